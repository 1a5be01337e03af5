-- uses: delivered_cells, range_rules
SELECT
    table_name,
    column_name,
    count(number) AS numbers,
    count(*) FILTER (CASE column_name
        WHEN 'speed_limit' THEN trunc(number) NOT IN (5, 10, 15, 20, 30, 40, 50, 60, 70, 80)
        ELSE number < low OR number > high
    END) AS violations,
    count(cell) - count(number) AS unparsable
FROM (FROM release_tables, (FROM range_rules UNION ALL BY NAME SELECT 'speed_limit' AS column_name))
LEFT JOIN (
    SELECT table_name, bound_to AS column_name, cell, number
    FROM delivered_cells JOIN locate_input_files USING (file_id)
) USING (table_name, column_name)
GROUP BY table_name, column_name
