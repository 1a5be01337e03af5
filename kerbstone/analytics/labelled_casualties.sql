-- uses: casualties_enriched, current_labels
WITH dictionary AS (
    SELECT map(list(field_name || '=' || code_value), list(label)) AS labels FROM current_labels
)
SELECT
    source_row,
    collision_index,
    collision_year,
    age_of_casualty,
    coalesce(labels['casualty_severity=' || casualty_severity], casualty_severity::VARCHAR) AS casualty_severity,
    coalesce(labels['casualty_type=' || casualty_type], casualty_type::VARCHAR) AS casualty_type,
    coalesce(labels['vehicle_type=' || vehicle_type], vehicle_type::VARCHAR) AS vehicle_type,
    coalesce(labels['police_force=' || police_force], police_force::VARCHAR) AS police_force,
    coalesce(labels['light_conditions=' || light_conditions], light_conditions::VARCHAR) AS light_conditions,
    coalesce(labels['weather_conditions=' || weather_conditions], weather_conditions::VARCHAR) AS weather_conditions,
    coalesce(labels['urban_or_rural_area=' || urban_or_rural_area], urban_or_rural_area::VARCHAR) AS urban_or_rural_area
FROM casualties_enriched, dictionary
