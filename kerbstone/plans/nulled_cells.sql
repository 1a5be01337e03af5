-- Every data cell of the three tables as text, after nulling.
-- uses: collisions_nulled, vehicles_nulled, casualties_nulled
SELECT 'Collisions' AS table_name, *
FROM (SELECT source_row, COLUMNS(* EXCLUDE source_row)::VARCHAR FROM collisions_nulled)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE source_row)))
UNION ALL
SELECT 'Vehicles', *
FROM (SELECT source_row, COLUMNS(* EXCLUDE source_row)::VARCHAR FROM vehicles_nulled)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE source_row)))
UNION ALL
SELECT 'Casualties', *
FROM (SELECT source_row, COLUMNS(* EXCLUDE source_row)::VARCHAR FROM casualties_nulled)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE source_row)))
