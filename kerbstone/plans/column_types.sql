-- The data columns of the three tables, with their types.
SELECT table_name, column_name, replace(lower(column_type), 'varchar', 'string') AS dtype
FROM (
    SELECT 'Collisions' AS table_name, * FROM (DESCRIBE collisions)
    UNION ALL SELECT 'Vehicles', * FROM (DESCRIBE vehicles)
    UNION ALL SELECT 'Casualties', * FROM (DESCRIBE casualties)
)
WHERE column_name <> 'source_row'
