-- uses: inspection_metrics, quality_gate, year_coverage
SELECT
    CASE metric
        WHEN 'rows' THEN 'shapes.' || table_name || '.0'
        WHEN 'columns' THEN 'shapes.' || table_name || '.1'
        WHEN 'surplus_rows' THEN 'contracts.collisions_unique'
        WHEN 'duplicate_rows' THEN 'contracts.' || lower(table_name) || '_dup'
        WHEN 'missing_fk' THEN 'contracts.' || lower(table_name) || '_missing_fk'
        WHEN 'speed_not_allowed' THEN 'contracts.speed_limit_outside_allowed.' || table_name
        ELSE replace(metric, 'range_', 'ranges.') || '.' || table_name
    END AS json_path,
    CASE metric WHEN 'surplus_rows' THEN (metric_value = 0)::VARCHAR ELSE metric_value::VARCHAR END AS json_value
FROM inspection_metrics
WHERE metric NOT IN ('new_nulls', 'years')
UNION ALL SELECT 'ranges.' || column_name || '.bounds.0', low::VARCHAR FROM range_rules
UNION ALL SELECT 'ranges.' || column_name || '.bounds.1', high::VARCHAR FROM range_rules
UNION ALL
SELECT
    'years_present.' || table_name || '.' || (row_number() OVER (PARTITION BY table_name ORDER BY collision_year) - 1),
    collision_year::VARCHAR
FROM year_coverage
UNION ALL SELECT 'issues.' || (row_number() OVER (ORDER BY issue_no) - 1), message FROM quality_gate
UNION ALL VALUES ('run.nrows', NULL), ('run.emit_samples', 'false')
