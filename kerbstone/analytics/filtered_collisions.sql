-- uses: collisions_clean, unique_vehicles, unique_casualties
SELECT *
FROM (
    SELECT
        source_row, collision_index, collision_year, police_force, latitude, longitude,
        (
            SELECT count(*) FROM unique_vehicles v
            WHERE v.collision_index IS NOT DISTINCT FROM c.collision_index AND vehicle_type = 1
        ) AS bicycles,
        (
            SELECT count(*) FROM unique_casualties p
            WHERE p.collision_index IS NOT DISTINCT FROM c.collision_index AND casualty_severity IN (1, 2)
        ) AS severe_casualties
    FROM collisions_clean c
    WHERE collision_year BETWEEN 2022 AND 2024 AND light_conditions BETWEEN 4 AND 7
)
WHERE bicycles > 0 AND severe_casualties > 0
