-- Every cell of the collisions before and after the updates, as text.
-- uses: unique_collisions, merge_collision_updates
SELECT *
FROM (
    SELECT false AS updated, collision_index AS key, COLUMNS(* EXCLUDE source_row)::VARCHAR FROM unique_collisions
    UNION ALL
    SELECT true, collision_index, COLUMNS(* EXCLUDE update_id)::VARCHAR FROM merge_collision_updates
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (updated, key))))
