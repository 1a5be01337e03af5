-- uses: inspection_metrics, quality_gate, year_coverage, top_values
WITH lines(section, place, line_text) AS (
    SELECT 'shapes', 0, '- Rows × Cols: '
        || string_agg(format('{}={:,}×{}', table_name, r.metric_value, c.metric_value), ', ' ORDER BY table_no)
    FROM release_tables JOIN inspection_metrics r USING (table_name) JOIN inspection_metrics c USING (table_name)
    WHERE r.metric = 'rows' AND c.metric = 'columns'
    UNION ALL
    SELECT 'years', table_no,
        concat('- **', table_name, '**: ', string_agg(collision_year, ', ' ORDER BY collision_year))
    FROM release_tables LEFT JOIN year_coverage USING (table_name)
    WHERE table_name <> 'Casualties'
    GROUP BY table_no, table_name
    UNION ALL
    SELECT 'ranges', rule_no, format('- **{}** [{}, {}]: ', column_name, low, high)
        || string_agg(table_name || '=' || metric_value, ', ' ORDER BY table_no)
    FROM release_tables JOIN inspection_metrics USING (table_name) JOIN range_rules ON metric = 'range_' || column_name
    GROUP BY rule_no, column_name, low, high
    UNION ALL
    SELECT 'top', 10 * column_no, '**' || column_name || '**' FROM categorical_columns
    UNION ALL
    SELECT 'top', 10 * column_no + table_no, '- ' || table_name || ': '
        || string_agg(coalesce(value_text, 'NA') || '×' || frequency, ', ' ORDER BY value_rank)
    FROM top_values JOIN categorical_columns USING (column_name) JOIN release_tables USING (table_name)
    WHERE value_rank <= 6
    GROUP BY column_no, table_no, table_name
    UNION ALL
    SELECT 'issues', issue_no, '- ' || message FROM quality_gate
    UNION ALL
    SELECT 'issues', 0, '- None detected.' WHERE NOT EXISTS (FROM quality_gate)
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY place) AS position, line_text FROM lines
