-- uses: collisions_nulled
WITH defects AS (
    SELECT
        police_force,
        collision_year,
        (latitude BETWEEN 49.8 AND 60.9 AND longitude BETWEEN -8.7 AND 1.8) IS NOT TRUE AS misplaced,
        (speed_limit IN (5, 10, 15, 20, 30, 40, 50, 60, 70, 80)) IS NOT TRUE AS odd_speed,
        (regexp_full_match(collision_date, '\d\d/\d\d/\d{4}') AND year(try_strptime(collision_date, '%d/%m/%Y')) > 0)
            IS NOT TRUE AS undated,
        count(*) OVER (PARTITION BY collision_index) > 1 AS repeated,
        NOT EXISTS (FROM vehicles v WHERE v.collision_index IS NOT DISTINCT FROM c.collision_index) AS childless
    FROM collisions_nulled c
)
SELECT
    police_force,
    collision_year,
    count(*) AS row_count,
    count(*) FILTER (misplaced) AS bad_location,
    count(*) FILTER (odd_speed) AS bad_speed,
    count(*) FILTER (undated) AS bad_date,
    count(*) FILTER (repeated) AS repeated_key,
    count(*) FILTER (childless) AS no_vehicles,
    count(*) FILTER (NOT (misplaced OR odd_speed OR undated OR repeated OR childless)) / count(*) AS sound_share,
    rank() OVER (PARTITION BY collision_year ORDER BY sound_share DESC) AS quality_rank
FROM defects
GROUP BY police_force, collision_year
