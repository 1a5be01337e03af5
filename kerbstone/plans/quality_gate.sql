-- uses: inspection_metrics
SELECT issue_no::BIGINT AS issue_no, printf(wording, metric_value) AS message, metric_value AS issue_count
FROM inspection_metrics
JOIN (VALUES
    (1, 'Collisions', 'surplus_rows', '[Collisions] collision_index not unique (dups=%d)'),
    (2, 'Vehicles', 'missing_fk', '[Vehicles] %d rows missing FK -> Collisions'),
    (3, 'Casualties', 'missing_fk', '[Casualties] %d rows missing FK -> Collisions'),
    (4, 'Vehicles', 'duplicate_rows', $$[Vehicles] duplicate rows on ['collision_index', 'vehicle_reference']: %d$$),
    (5, 'Casualties', 'duplicate_rows',
        $$[Casualties] duplicate rows on ['collision_index', 'vehicle_reference', 'casualty_reference']: %d$$)
) AS issues(issue_no, table_name, metric, wording) USING (table_name, metric)
WHERE metric_value > 0
