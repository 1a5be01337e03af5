-- uses: version_cells
WITH compared AS (
    SELECT
        key,
        column_name,
        CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_and(updated) THEN 'added' ELSE 'removed' END AS change_kind,
        max(cell) FILTER (NOT updated) AS was,
        max(cell) FILTER (updated) AS now
    FROM version_cells
    GROUP BY key, column_name
)
SELECT
    key AS collision_index,
    change_kind,
    string_agg(column_name, ',' ORDER BY column_name) FILTER (change_kind = 'changed' AND was IS DISTINCT FROM now)
        AS changed_columns,
    (max(was) FILTER (column_name = 'collision_severity'))::BIGINT AS severity_before,
    (max(now) FILTER (column_name = 'collision_severity'))::BIGINT AS severity_after
FROM compared
GROUP BY key, change_kind
HAVING change_kind <> 'changed' OR changed_columns IS NOT NULL
