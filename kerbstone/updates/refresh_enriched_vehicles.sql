-- uses: vehicles_enriched, merge_collision_updates
SELECT
    source_row, v.collision_index, vehicle_reference, c.collision_year AS collision_year_y, collision_ref_no, latitude,
    longitude, police_force, collision_severity, number_of_vehicles, number_of_casualties, speed_limit,
    light_conditions, weather_conditions, urban_or_rural_area
FROM (SELECT source_row, collision_index, vehicle_reference FROM vehicles_enriched) v
LEFT JOIN merge_collision_updates c ON c.collision_index IS NOT DISTINCT FROM v.collision_index
EXCEPT
SELECT
    source_row, collision_index, vehicle_reference, collision_year_y, collision_ref_no, latitude,
    longitude, police_force, collision_severity, number_of_vehicles, number_of_casualties, speed_limit,
    light_conditions, weather_conditions, urban_or_rural_area
FROM vehicles_enriched
