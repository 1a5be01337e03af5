-- uses: dated_collisions, unique_casualties
WITH checks(source_row, check_name, collision_index, recorded, expected) AS (
    SELECT source_row, 'year', collision_index, collision_year::VARCHAR, year(day)::VARCHAR FROM dated_collisions
    UNION ALL
    SELECT source_row, 'weekday', collision_index, day_of_week::VARCHAR, (dayofweek(day) + 1)::VARCHAR
    FROM dated_collisions
    UNION ALL
    SELECT source_row, 'index', collision_index, collision_index, collision_year || collision_ref_no
    FROM dated_collisions
    UNION ALL
    SELECT source_row, 'severity', collision_index, collision_severity::VARCHAR, (
        SELECT min(casualty_severity)::VARCHAR
        FROM unique_casualties p
        WHERE p.collision_index IS NOT DISTINCT FROM c.collision_index AND casualty_severity BETWEEN 1 AND 3
    )
    FROM dated_collisions c
)
SELECT * FROM checks WHERE recorded <> expected
