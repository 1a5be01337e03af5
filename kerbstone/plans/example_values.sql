-- uses: nulled_cells, column_types
WITH cells AS (
    SELECT
        *,
        CASE WHEN dtype = 'double' THEN try_cast(split_part(cell, 'e', 2) AS INTEGER) END AS exponent,
        regexp_extract(cell, '^-?') AS sign,
        regexp_replace(cell, 'e.*|[-.]', '', 'g') AS digits
    FROM nulled_cells JOIN column_types USING (table_name, column_name)
    WHERE cell IS NOT NULL
)
SELECT
    table_name,
    column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY source_row) AS position,
    source_row,
    CASE
        WHEN exponent < 0 THEN sign || '0.' || repeat('0', -exponent - 1) || digits
        WHEN exponent > 0 THEN sign || rpad(digits, exponent + 1, '0') || '.0'
        ELSE cell
    END AS example
FROM cells
QUALIFY position <= 10
