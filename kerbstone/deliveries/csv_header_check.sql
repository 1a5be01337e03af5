-- uses: file_headers, column_types
WITH files AS (
    SELECT * REPLACE (coalesce(names, []) AS names)
    FROM locate_input_files
    JOIN release_tables USING (table_name)
    JOIN (SELECT table_name, list(column_name) AS expected FROM column_types GROUP BY ALL) USING (table_name)
    LEFT JOIN file_headers USING (file_id)
    WHERE match_kind <> 'missing'
)
SELECT
    delivery,
    table_name,
    file_id,
    len(names) AS column_count,
    array_to_string(list_sort([name FOR name IN expected IF name NOT IN names]), ',') AS missing_columns,
    array_to_string(list_sort(list_distinct([name FOR name IN names IF name NOT IN expected])), ',') AS extra_columns,
    list_has_all(names, ['collision_index', 'vehicle_reference', 'casualty_reference'][1:table_no]) AS key_complete
FROM files
