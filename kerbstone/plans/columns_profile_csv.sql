-- uses: nulled_cells, column_types
SELECT
    table_name,
    column_name,
    dtype,
    count(cell) AS non_null,
    100.0 * (count(source_row) - count(cell)) / nullif(count(source_row), 0) AS null_pct,
    count(DISTINCT cell) AS nunique,
    (CASE dtype WHEN 'string' THEN coalesce(sum(strlen(cell)), 0) ELSE 8 * count(cell) END)::BIGINT AS memory_bytes
FROM column_types LEFT JOIN nulled_cells USING (table_name, column_name)
GROUP BY table_name, column_name, dtype
