-- The figures of an inspection, per table and metric.
-- uses: release_tables, range_rules, column_types, key_integrity, orphan_rows, rule_violations, sentinel_audit
SELECT table_name, 'rows' AS metric, row_count AS metric_value FROM key_integrity WHERE key_kind = 'primary'
UNION ALL
SELECT table_name, 'columns', count(*) FROM column_types GROUP BY ALL
UNION ALL
SELECT table_name, 'new_nulls', coalesce(sum(cells), 0)::BIGINT
FROM release_tables LEFT JOIN sentinel_audit USING (table_name) GROUP BY ALL
UNION ALL
SELECT table_name, 'years', count(DISTINCT cell) FILTER (column_name = 'collision_year')
FROM release_tables LEFT JOIN nulled_cells USING (table_name) GROUP BY ALL
UNION ALL
SELECT table_name, 'speed_not_allowed', count(*) FILTER (violation = 'not_allowed')
FROM release_tables LEFT JOIN rule_violations USING (table_name) GROUP BY ALL
UNION ALL
SELECT table_name, 'range_' || column_name, count(violation)
FROM (FROM release_tables, range_rules) LEFT JOIN rule_violations USING (table_name, column_name) GROUP BY ALL
UNION ALL
SELECT table_name, 'surplus_rows', surplus_rows FROM key_integrity WHERE table_name = 'Collisions'
UNION ALL
SELECT table_name, 'duplicate_rows', duplicate_rows
FROM key_integrity WHERE table_name <> 'Collisions' AND key_kind = 'primary'
UNION ALL
SELECT 'Vehicles', 'missing_fk', count(*) FROM orphan_rows WHERE link = 'vehicle_to_collision'
UNION ALL
SELECT 'Casualties', 'missing_fk', count(*) FROM orphan_rows WHERE link = 'casualty_to_collision'
