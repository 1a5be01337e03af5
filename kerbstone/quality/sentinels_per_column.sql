WITH cleaned AS (
    SELECT * REPLACE (
        nullif(vehicle_reference, -1) AS vehicle_reference,
        nullif(engine_capacity_cc, -1) AS engine_capacity_cc,
        if(age_of_driver IN (-1, 999), NULL, age_of_driver) AS age_of_driver,
        if(vehicle_type IN (-1, 99), NULL, vehicle_type) AS vehicle_type,
        if(collision_year IN (-1, 97, 98, 99, 997, 998, 999), NULL, collision_year) AS collision_year,
        if(vehicle_manoeuvre IN (-1, 97, 98, 99, 997, 998, 999), NULL, vehicle_manoeuvre) AS vehicle_manoeuvre,
        if(age_of_vehicle IN (-1, 97, 98, 99, 997, 998, 999), NULL, age_of_vehicle) AS age_of_vehicle,
        if(sex_of_driver IN (-1, 97, 98, 99, 997, 998, 999), NULL, sex_of_driver) AS sex_of_driver
    )
    FROM vehicles
)
SELECT *, len(list_filter(
    [vehicle_reference, engine_capacity_cc, age_of_driver, vehicle_type],
    lambda code: code IN (97, 98, 99, 997, 998, 999)
)) AS rescued_cells
FROM cleaned
