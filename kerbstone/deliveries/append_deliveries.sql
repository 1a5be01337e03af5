-- uses: deliveries_clean_enrich, release_tables, collisions_clean, unique_vehicles, unique_casualties
WITH origins AS (
    SELECT delivery FROM deliveries_clean_enrich WHERE status = 'built' UNION ALL SELECT NULL
), offered AS (
    SELECT table_name, delivery, collision_index, extra_cells FROM kept_delivered_rows JOIN origins USING (delivery)
    UNION ALL SELECT 'Collisions', NULL, collision_index, 0 FROM collisions_clean
    UNION ALL SELECT 'Vehicles', NULL, collision_index, 0 FROM unique_vehicles
    UNION ALL SELECT 'Casualties', NULL, collision_index, 0 FROM unique_casualties
), judged AS (
    SELECT *, rank() OVER (PARTITION BY collision_index ORDER BY delivery NULLS FIRST) = 1 AS is_stored FROM offered
)
SELECT
    table_name,
    delivery,
    count(*) FILTER (is_stored) AS rows_stored,
    count(*) FILTER (NOT is_stored) AS rows_held,
    coalesce(sum(extra_cells) FILTER (is_stored), 0)::BIGINT AS extra_cells
FROM (FROM judged UNION ALL BY NAME FROM release_tables, origins)
GROUP BY table_name, delivery
