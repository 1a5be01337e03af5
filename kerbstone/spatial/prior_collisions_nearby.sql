-- uses: close_collisions
SELECT
    a.source_row,
    a.collision_index,
    count(*) FILTER (earlier) AS prior_collisions,
    count(*) FILTER (earlier AND b.is_severe) AS prior_severe,
    min(a.day - b.day) FILTER (earlier) AS days_since_last,
    sqrt(min(squared_distance) FILTER (earlier)) AS nearest_metres
FROM (SELECT *, squared_distance <= 50 * 50 AND a.day - b.day BETWEEN 1 AND 365 AS earlier FROM close_collisions)
WHERE a.day IS NOT NULL
GROUP BY ALL
