-- uses: nulled_cells, current_labels
SELECT field_name, code_value, label AS code_label, count(source_row) AS row_count
FROM (
    SELECT column_name AS field_name, try_cast(cell AS BIGINT) AS code_value, source_row FROM nulled_cells
    UNION ALL
    SELECT field_name, code_value, NULL FROM code_labels
)
LEFT JOIN current_labels USING (field_name, code_value)
WHERE code_value NOT IN (-1, 97, 98, 99, 997, 998, 999) AND field_name IN (
    'police_force', 'collision_severity', 'day_of_week', 'road_type', 'light_conditions', 'weather_conditions',
    'urban_or_rural_area', 'vehicle_type', 'vehicle_manoeuvre', 'casualty_severity', 'casualty_type', 'casualty_class'
)
GROUP BY ALL
