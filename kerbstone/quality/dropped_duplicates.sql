-- uses: nulled_cells
WITH keyed AS (
    SELECT 'Vehicles' AS table_name, source_row, collision_index,
        min(source_row) OVER (PARTITION BY collision_index, vehicle_reference) AS kept_source_row
    FROM vehicles_nulled
    UNION ALL
    SELECT 'Casualties', source_row, collision_index,
        min(source_row) OVER (PARTITION BY collision_index, vehicle_reference, casualty_reference)
    FROM casualties_nulled
)
SELECT
    keyed.*,
    coalesce(string_agg(own.column_name, ',' ORDER BY own.column_name) FILTER (own.cell IS DISTINCT FROM kept.cell), '')
        AS differing_columns
FROM keyed
JOIN nulled_cells own USING (table_name, source_row)
JOIN nulled_cells kept
    ON kept.table_name = keyed.table_name AND kept.source_row = kept_source_row AND kept.column_name = own.column_name
WHERE keyed.source_row <> kept_source_row
GROUP BY ALL
