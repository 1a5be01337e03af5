-- uses: collisions_nulled, vehicles_nulled, casualties_nulled
WITH parents AS (
    SELECT source_row, collision_index, CASE
        WHEN collision_index IS NULL THEN 'null_key'
        WHEN latitude + longitude IS NOT NULL
            AND NOT (latitude BETWEEN 49.8 AND 60.9 AND longitude BETWEEN -8.7 AND 1.8) THEN 'outside_box'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 OR collision_year NOT BETWEEN 2010 AND 2100 THEN 'out_of_range'
    END AS defect
    FROM collisions_nulled
), children AS (
    SELECT source_row, collision_index, vehicle_reference, CASE
        WHEN collision_index IS NULL OR vehicle_reference IS NULL THEN 'null_key'
        WHEN collision_year NOT BETWEEN 2010 AND 2100 OR age_of_driver NOT BETWEEN 0 AND 110
            OR age_of_vehicle NOT BETWEEN 0 AND 80 OR engine_capacity_cc NOT BETWEEN 0 AND 12000 THEN 'out_of_range'
        WHEN collision_index NOT IN (SELECT collision_index FROM parents WHERE defect IS NULL) THEN 'no_parent'
    END AS defect
    FROM vehicles_nulled
), grandchildren AS (
    SELECT source_row, collision_index, vehicle_reference, casualty_reference, CASE
        WHEN collision_index IS NULL OR vehicle_reference IS NULL OR casualty_reference IS NULL THEN 'null_key'
        WHEN NOT EXISTS (
            FROM children v
            WHERE v.defect IS NULL AND v.collision_index = p.collision_index
                AND v.vehicle_reference = p.vehicle_reference
        ) THEN 'no_parent'
    END AS defect
    FROM casualties_nulled p
)
SELECT
    table_name,
    source_row,
    collision_index,
    coalesce(defect, CASE WHEN source_row > min(source_row) OVER same_key THEN 'repeated_key' END) AS reason
FROM (
    SELECT 'Collisions' AS table_name, * FROM parents
    UNION ALL BY NAME SELECT 'Vehicles' AS table_name, * FROM children
    UNION ALL BY NAME SELECT 'Casualties' AS table_name, * FROM grandchildren
)
WINDOW same_key AS (PARTITION BY table_name, defect, collision_index, vehicle_reference, casualty_reference)
QUALIFY reason IS NOT NULL
