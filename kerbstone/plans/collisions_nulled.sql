-- The raw collisions with unknown-value codes and NaN turned into nulls.
SELECT
    source_row, collision_index, collision_ref_no, collision_date, collision_time, district_code, road_name, narrative,
    CASE WHEN NOT isnan(COLUMNS(['latitude', 'longitude'])) THEN COLUMNS(['latitude', 'longitude']) END,
    list_filter([COLUMNS([
        'collision_year', 'police_force', 'collision_severity', 'number_of_vehicles', 'number_of_casualties',
        'speed_limit', 'light_conditions', 'weather_conditions', 'urban_or_rural_area', 'day_of_week', 'road_type',
        'easting', 'northing'
    ])], lambda code: code NOT IN (-1, 97, 98, 99, 997, 998, 999))[1]
FROM collisions
