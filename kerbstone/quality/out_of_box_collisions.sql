-- uses: collisions_clean
SELECT
    source_row,
    collision_index,
    latitude,
    longitude,
    CASE
        WHEN latitude = 0 AND longitude = 0 THEN 'zero_point'
        WHEN longitude BETWEEN 49.8 AND 60.9 AND latitude BETWEEN -8.7 AND 1.8 THEN 'swapped'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'off_globe'
        ELSE 'elsewhere'
    END AS cause,
    EXISTS (FROM collisions_clean k WHERE k.collision_index IS NOT DISTINCT FROM c.collision_index) AS key_survives,
    (SELECT count(*) FROM vehicles v WHERE v.collision_index IS NOT DISTINCT FROM c.collision_index) AS vehicle_rows,
    (SELECT count(*) FROM casualties p WHERE p.collision_index IS NOT DISTINCT FROM c.collision_index) AS casualty_rows
FROM collisions c
WHERE source_row NOT IN (SELECT source_row FROM collisions_clean)
