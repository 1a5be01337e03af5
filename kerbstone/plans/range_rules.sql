-- The plausible bounds, in the order of the reports.
SELECT * FROM (VALUES
    (1, 'latitude', -90, 90),
    (2, 'longitude', -180, 180),
    (3, 'collision_year', 2010, 2100),
    (4, 'age_of_driver', 0, 110),
    (5, 'age_of_vehicle', 0, 80),
    (6, 'engine_capacity_cc', 0, 12000)
) AS rules(rule_no, column_name, low, high)
