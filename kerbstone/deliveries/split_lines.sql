-- The non-empty lines of the chosen files, with their unquoted fields if they are well-formed.
-- uses: locate_input_files
SELECT
    file_id,
    line_no,
    line_text,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) END AS fields
FROM (
    SELECT *, CASE line_no WHEN 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS line
    FROM delivery_lines
)
WHERE line <> '' AND file_id IN (SELECT file_id FROM locate_input_files)
