-- uses: force_calendar
SELECT police_force, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days
FROM (SELECT *, sum(collisions) OVER (PARTITION BY police_force ORDER BY day) AS so_far FROM force_calendar)
WHERE collisions = 0
GROUP BY police_force, so_far
HAVING gap_days >= 28
