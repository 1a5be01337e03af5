-- uses: unique_collisions, vehicles_nulled, casualties_nulled
WITH said AS (
    SELECT 'Vehicles' AS table_name, collision_index, number_of_vehicles AS declared FROM unique_collisions
    UNION ALL
    SELECT 'Casualties', collision_index, number_of_casualties FROM unique_collisions
), seen AS (
    SELECT table_name, collision_index, count(*) AS found
    FROM (
        SELECT 'Vehicles' AS table_name, collision_index, vehicle_reference FROM vehicles_nulled
        UNION
        SELECT 'Casualties', collision_index, casualty_reference FROM casualties_nulled
    )
    GROUP BY ALL
)
SELECT
    coalesce(said.table_name, seen.table_name) AS table_name,
    coalesce(said.collision_index, seen.collision_index) AS collision_index,
    declared,
    found,
    CASE WHEN coalesce(declared, found) IS NOT NULL THEN coalesce(declared, 0) - coalesce(found, 0) END AS difference
FROM said
FULL JOIN seen ON said.table_name = seen.table_name AND said.collision_index IS NOT DISTINCT FROM seen.collision_index
WHERE difference IS DISTINCT FROM 0
