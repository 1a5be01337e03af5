-- uses: split_lines
SELECT file_id, fields AS names FROM split_lines WHERE line_no = 1 AND fields IS NOT NULL
