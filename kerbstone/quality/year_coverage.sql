-- uses: collisions_nulled, vehicles_nulled
WITH days AS (
    SELECT
        collision_year,
        CASE WHEN regexp_full_match(collision_date, '\d\d/\d\d/' || printf('%04d', nullif(collision_year, 0)))
            THEN try_strptime(collision_date, '%d/%m/%Y')::DATE END AS day
    FROM collisions_nulled
)
SELECT
    'Collisions' AS table_name,
    collision_year,
    count(*) AS row_count,
    collision_year BETWEEN 2010 AND 2100 AS in_range,
    min(day) AS first_date,
    max(day) AS last_date,
    count(DISTINCT month(day)) AS months_present,
    months_present < 12 AS partial_year
FROM days
WHERE collision_year IS NOT NULL
GROUP BY collision_year
UNION ALL
SELECT 'Vehicles', collision_year, count(*), collision_year BETWEEN 2010 AND 2100, NULL, NULL, NULL, NULL
FROM vehicles_nulled
WHERE collision_year IS NOT NULL
GROUP BY collision_year
