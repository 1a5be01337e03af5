-- uses: unique_collisions, deciding_updates
SELECT * EXCLUDE source_row
FROM unique_collisions c
WHERE NOT EXISTS (FROM collision_updates u WHERE u.collision_index = c.collision_index)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, removed) FROM deciding_updates WHERE NOT removed
