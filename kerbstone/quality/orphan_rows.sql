-- uses: vehicles_nulled, casualties_nulled
SELECT 'vehicle_to_collision' AS link, source_row, collision_index, vehicle_reference
FROM vehicles_nulled v
WHERE NOT EXISTS (FROM collisions c WHERE c.collision_index IS NOT DISTINCT FROM v.collision_index)
UNION ALL
SELECT 'casualty_to_collision', source_row, collision_index, vehicle_reference
FROM casualties_nulled p
WHERE NOT EXISTS (FROM collisions c WHERE c.collision_index IS NOT DISTINCT FROM p.collision_index)
UNION ALL
SELECT 'casualty_to_vehicle', source_row, collision_index, vehicle_reference
FROM casualties_nulled p
WHERE NOT EXISTS (
    FROM vehicles_nulled v
    WHERE v.collision_index IS NOT DISTINCT FROM p.collision_index
        AND v.vehicle_reference IS NOT DISTINCT FROM p.vehicle_reference
)
