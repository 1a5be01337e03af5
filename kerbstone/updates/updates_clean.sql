-- uses: updates_nulled
SELECT
    update_id, changed_at, withdrawn OR misplaced AS removed,
    collision_index, collision_year, collision_ref_no, latitude, longitude, police_force, collision_severity,
    number_of_vehicles, number_of_casualties,
    CASE WHEN speed_limit IN (5, 10, 15, 20, 30, 40, 50, 60, 70, 80) THEN speed_limit END AS speed_limit,
    light_conditions, weather_conditions, urban_or_rural_area, day_of_week, road_type, collision_date,
    collision_time, easting, northing, district_code, road_name, narrative
FROM updates_nulled
