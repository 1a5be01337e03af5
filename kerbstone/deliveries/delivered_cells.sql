-- Every cell of the accepted lines, with its value as a number and as a whole number.
-- uses: split_lines, file_headers
WITH raw AS (
    SELECT file_id, line_no, names, unnest(fields) AS field, generate_subscripts(fields, 1) AS position
    FROM split_lines JOIN file_headers USING (file_id)
    WHERE line_no > 1 AND len(fields) = len(names)
)
SELECT
    file_id,
    line_no,
    position,
    CASE WHEN list_position(names, names[position]) = position THEN names[position] END AS bound_to,
    CASE WHEN field NOT IN (
        '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN field END AS cell,
    CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN field::DOUBLE END AS number,
    CASE WHEN number = trunc(number) THEN try_cast(field AS BIGINT) END AS whole
FROM raw
