-- uses: collisions_nulled, vehicles_nulled, casualties_nulled
WITH keys(table_name, key_kind, key) AS (
    SELECT 'Collisions', 'primary', [collision_index] FROM collisions_nulled
    UNION ALL SELECT 'Vehicles', 'primary', [collision_index, vehicle_reference::VARCHAR] FROM vehicles_nulled
    UNION ALL SELECT 'Vehicles', 'parent', [collision_index] FROM vehicles_nulled
    UNION ALL SELECT 'Casualties', 'parent', [collision_index] FROM casualties_nulled
    UNION ALL SELECT 'Casualties', 'primary', [collision_index, vehicle_reference::VARCHAR, casualty_reference::VARCHAR]
    FROM casualties_nulled
), kinds(table_name, key_kind) AS (
    VALUES ('Collisions', 'primary'), ('Vehicles', 'primary'), ('Vehicles', 'parent'), ('Casualties', 'primary'),
        ('Casualties', 'parent')
)
SELECT
    table_name,
    key_kind,
    count(key) AS row_count,
    count(DISTINCT key) AS distinct_keys,
    row_count - distinct_keys AS surplus_rows,
    count(*) FILTER (holders > 1) AS duplicate_rows,
    count(DISTINCT key) FILTER (holders > 1) AS repeated_keys,
    coalesce(max(holders), 0) AS largest_group,
    count(*) FILTER (list_count(key) < len(key)) AS null_key_rows,
    surplus_rows = 0 AS is_unique
FROM kinds
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, key_kind, key) AS holders FROM keys)
    USING (table_name, key_kind)
GROUP BY table_name, key_kind
