-- uses: split_lines, file_headers
SELECT
    file_id,
    line_no,
    CASE
        WHEN names IS NULL THEN 'no_header'
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
    END AS reason,
    len(names) AS header_fields,
    len(fields) AS line_fields,
    line_text
FROM split_lines LEFT JOIN file_headers USING (file_id)
WHERE line_no > 1 AND reason IS NOT NULL
