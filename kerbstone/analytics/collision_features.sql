-- uses: collisions_clean, unique_vehicles, unique_casualties
WITH fleets AS (
    SELECT
        collision_index,
        count(*) AS vehicle_count,
        count(DISTINCT vehicle_type) AS vehicle_types,
        first(vehicle_type ORDER BY alike DESC, vehicle_type) FILTER (vehicle_type IS NOT NULL) AS main_vehicle_type,
        min(age_of_driver) FILTER (age_of_driver BETWEEN 0 AND 110) AS youngest_driver,
        max(age_of_driver) FILTER (age_of_driver BETWEEN 0 AND 110) AS oldest_driver,
        avg(age_of_vehicle) FILTER (age_of_vehicle BETWEEN 0 AND 80) AS mean_vehicle_age,
        max(engine_capacity_cc) FILTER (engine_capacity_cc BETWEEN 0 AND 12000) AS largest_engine_cc
    FROM (SELECT *, count(*) OVER (PARTITION BY collision_index, vehicle_type) AS alike FROM unique_vehicles)
    GROUP BY ALL
), people AS (
    SELECT
        collision_index,
        count(*) AS casualty_count,
        count(*) FILTER (casualty_type = 0) AS on_foot,
        count(*) FILTER (age_of_casualty BETWEEN 0 AND 15) AS child_casualties
    FROM unique_casualties
    GROUP BY ALL
)
SELECT
    source_row, c.collision_index, collision_year, collision_severity,
    coalesce(vehicle_count, 0) AS vehicle_count,
    coalesce(casualty_count, 0) AS casualty_count,
    coalesce(vehicle_types, 0) AS vehicle_types,
    main_vehicle_type, youngest_driver, oldest_driver, mean_vehicle_age, largest_engine_cc,
    coalesce(on_foot, 0) AS on_foot,
    coalesce(child_casualties, 0) AS child_casualties
FROM collisions_clean c
LEFT JOIN fleets ON fleets.collision_index IS NOT DISTINCT FROM c.collision_index
LEFT JOIN people ON people.collision_index IS NOT DISTINCT FROM c.collision_index
