-- The raw casualties with unknown-value codes turned into nulls.
SELECT
    source_row, collision_index,
    list_filter(
        [COLUMNS(* EXCLUDE (source_row, collision_index))], lambda code: code NOT IN (-1, 97, 98, 99, 997, 998, 999)
    )[1]
FROM casualties
