-- uses: nulled_cells, categorical_columns
SELECT
    table_name,
    column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, cell NULLS LAST) AS value_rank,
    cell AS value_text,
    count(*) AS frequency
FROM nulled_cells JOIN categorical_columns USING (column_name)
GROUP BY table_name, column_name, cell
QUALIFY value_rank <= 12
