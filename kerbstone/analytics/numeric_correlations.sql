-- uses: vehicles_enriched, range_rules
WITH names AS (
    SELECT unnest([
        'age_of_driver', 'age_of_vehicle', 'engine_capacity_cc', 'number_of_casualties', 'number_of_vehicles',
        'speed_limit'
    ]) AS name
), cells AS (
    SELECT source_row, column_name, value
    FROM (FROM vehicles_enriched UNPIVOT (value FOR column_name IN (
        age_of_driver, age_of_vehicle, engine_capacity_cc, number_of_casualties, number_of_vehicles, speed_limit
    )))
    LEFT JOIN range_rules USING (column_name)
    WHERE low IS NULL OR value BETWEEN low AND high
)
SELECT column_a, column_b, count(x) AS row_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y
    FROM cells a JOIN cells b USING (source_row)
) USING (column_a, column_b)
GROUP BY column_a, column_b
