-- uses: nulled_cells, range_rules
SELECT
    table_name,
    source_row,
    column_name,
    collision_index,
    try_cast(cell AS DOUBLE) AS bad_value,
    CASE
        WHEN bad_value < low THEN 'too_low'
        WHEN bad_value > high THEN 'too_high'
        WHEN column_name = 'speed_limit' AND bad_value NOT IN (5, 10, 15, 20, 30, 40, 50, 60, 70, 80) THEN 'not_allowed'
    END AS violation,
    low::BIGINT AS low_bound,
    high::BIGINT AS high_bound
FROM nulled_cells
LEFT JOIN range_rules USING (column_name)
JOIN (SELECT table_name, source_row, cell AS collision_index FROM nulled_cells WHERE column_name = 'collision_index')
    USING (table_name, source_row)
WHERE violation IS NOT NULL
