-- uses: delivered_cells
WITH lines AS (
    SELECT file_id, line_no, map(list(bound_to), list({'text': cell, 'number': number, 'whole': whole})) AS cells
    FROM delivered_cells JOIN locate_input_files USING (file_id)
    WHERE table_name = 'Collisions' AND bound_to IS NOT NULL
    GROUP BY ALL
)
SELECT
    file_id,
    line_no,
    cells['collision_index'].text AS collision_index,
    cells['collision_year'].whole AS collision_year,
    cells['collision_ref_no'].text AS collision_ref_no,
    cells['latitude'].number AS latitude,
    cells['longitude'].number AS longitude,
    cells['police_force'].whole AS police_force,
    cells['collision_severity'].whole AS collision_severity,
    cells['number_of_vehicles'].whole AS number_of_vehicles,
    cells['number_of_casualties'].whole AS number_of_casualties,
    cells['speed_limit'].whole AS speed_limit,
    cells['light_conditions'].whole AS light_conditions,
    cells['weather_conditions'].whole AS weather_conditions,
    cells['urban_or_rural_area'].whole AS urban_or_rural_area,
    cells['day_of_week'].whole AS day_of_week,
    cells['road_type'].whole AS road_type,
    cells['collision_date'].text AS collision_date,
    cells['collision_time'].text AS collision_time,
    cells['easting'].whole AS easting,
    cells['northing'].whole AS northing,
    cells['district_code'].text AS district_code,
    cells['road_name'].text AS road_name,
    cells['narrative'].text AS narrative
FROM lines
