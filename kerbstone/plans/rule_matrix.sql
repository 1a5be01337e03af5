-- uses: release_tables, rule_violations
SELECT
    table_name,
    column_name,
    low::DOUBLE AS low_bound,
    high::DOUBLE AS high_bound,
    count(cell) AS checked,
    count(violation) AS violations
FROM (FROM release_tables, (FROM range_rules UNION ALL BY NAME SELECT 'speed_limit' AS column_name))
LEFT JOIN nulled_cells USING (table_name, column_name)
LEFT JOIN rule_violations USING (table_name, column_name, source_row)
GROUP BY table_name, column_name, low, high
