-- uses: dated_collisions
WITH months AS (
    SELECT f.police_force, range::DATE AS month_start, count(day) AS collisions, count(*) FILTER (is_severe) AS severe
    FROM (SELECT DISTINCT police_force FROM dated_collisions WHERE year(day) BETWEEN 2020 AND 2024) f
    CROSS JOIN range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)
    LEFT JOIN dated_collisions c
        ON c.police_force IS NOT DISTINCT FROM f.police_force AND date_trunc('month', day) = range
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN month_start >= DATE '2020-12-01' THEN (sum(collisions) OVER (in_time ROWS 11 PRECEDING))::BIGINT END
        AS rolling_year,
    lag(collisions, 12) OVER in_time AS year_before,
    (collisions - year_before) / nullif(year_before, 0) AS yearly_change
FROM months
WINDOW in_time AS (PARTITION BY police_force ORDER BY month_start)
