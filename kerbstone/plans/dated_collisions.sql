-- The clean collisions with their valid date and minute of the day, if any.
-- uses: collisions_clean
SELECT
    *,
    CASE WHEN regexp_full_match(collision_date, '\d\d/\d\d/\d{4}') AND collision_date NOT LIKE '%/0000'
        THEN try_strptime(collision_date, '%d/%m/%Y')::DATE END AS day,
    CASE WHEN regexp_full_match(collision_time, '([01]\d|2[0-3]):[0-5]\d')
        THEN 60 * collision_time[1:2]::BIGINT + collision_time[4:5]::BIGINT END AS minute,
    coalesce(collision_severity IN (1, 2), false) AS is_severe
FROM collisions_clean
