-- uses: nulled_cells, column_types
SELECT
    table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY source_row) AS position,
    max(cell) FILTER (column_name = 'collision_index') AS collision_index,
    count(*) - count(cell) AS null_cells,
    coalesce(sum(length(cell)) FILTER (dtype = 'string'), 0)::BIGINT AS text_chars
FROM nulled_cells JOIN column_types USING (table_name, column_name)
GROUP BY table_name, source_row
QUALIFY position <= 1000
