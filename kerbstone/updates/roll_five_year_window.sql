-- uses: unique_collisions, merge_collision_updates
WITH earlier AS (
    SELECT * EXCLUDE source_row FROM unique_collisions WHERE collision_year BETWEEN 2020 AND 2024
), later AS (
    SELECT * EXCLUDE update_id FROM merge_collision_updates WHERE collision_year BETWEEN 2021 AND 2025
)
SELECT
    year AS collision_year,
    (SELECT count(*) FROM earlier WHERE collision_year = year) AS rows_before,
    (SELECT count(*) FROM later WHERE collision_year = year) AS rows_after,
    (SELECT count(*) FROM (FROM earlier EXCEPT FROM later) WHERE collision_year = year) AS rows_removed,
    (SELECT count(*) FROM (FROM later EXCEPT FROM earlier) WHERE collision_year = year) AS rows_added
FROM range(2020, 2026) AS years(year)
