-- uses: nulled_cells
WITH patterns AS (
    SELECT
        table_name,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (cell IS NULL), '') AS pattern,
        count(*) - count(cell) AS missing_columns
    FROM nulled_cells
    GROUP BY table_name, source_row
)
SELECT *, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share
FROM patterns
GROUP BY table_name, pattern, missing_columns
