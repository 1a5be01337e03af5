-- The previewed columns, in the order of the reports.
SELECT * FROM unnest([
    'collision_severity', 'day_of_week', 'road_type', 'speed_limit', 'weather_conditions', 'light_conditions',
    'urban_or_rural_area', 'vehicle_type', 'vehicle_manoeuvre', 'casualty_severity', 'casualty_type'
]) WITH ORDINALITY AS previewed(column_name, column_no)
