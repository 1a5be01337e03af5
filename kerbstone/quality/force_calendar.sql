-- Every day of the five years with its collisions, for each force that has any.
-- uses: dated_collisions
SELECT police_force, day, count(source_row) AS collisions
FROM (
    FROM (SELECT DISTINCT police_force FROM dated_collisions WHERE year(day) BETWEEN 2020 AND 2024),
        (SELECT range::DATE AS day FROM range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 DAY))
)
LEFT JOIN dated_collisions USING (police_force, day)
WHERE police_force IS NOT NULL
GROUP BY ALL
