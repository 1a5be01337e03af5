-- uses: delivered_cells
SELECT
    file_id,
    position,
    column_name,
    CASE
        WHEN column_name IN ('collision_index', 'collision_ref_no') OR count(cell) = 0 THEN 'string'
        WHEN count(whole) FILTER (regexp_full_match(cell, ' *[+-]?\d+ *')) = count(cell) THEN 'bigint'
        WHEN count(number) = count(cell) THEN 'double'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS non_null
FROM (SELECT file_id, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM file_headers)
LEFT JOIN delivered_cells USING (file_id, position)
GROUP BY file_id, position, column_name
