-- The delivered rows that survive cleaning, whether or not their delivery is built.
-- uses: delivered_cells, csv_header_check, column_types
WITH files AS (
    FROM csv_header_check
    LEFT JOIN file_headers USING (file_id)
    JOIN (SELECT table_name, list(column_name) AS declared FROM column_types GROUP BY ALL) USING (table_name)
), lines AS (
    SELECT
        delivery,
        table_name,
        line_no,
        key_complete,
        'vehicle_reference' IN names AS names_vehicles,
        max(cell) FILTER (bound_to = 'collision_index') AS collision_index,
        max(code) FILTER (bound_to = 'vehicle_reference') AS vehicle_reference,
        max(code) FILTER (bound_to = 'casualty_reference' AND table_name = 'Casualties') AS casualty_reference,
        max(code) FILTER (bound_to = 'vehicle_type') AS vehicle_type,
        max(number) FILTER (bound_to = 'latitude') AS latitude,
        max(number) FILTER (bound_to = 'longitude') AS longitude,
        count(cell) FILTER (bound_to IS NOT NULL AND bound_to NOT IN declared) AS extra_cells
    FROM files
    JOIN (SELECT *, if(whole IN (-1, 97, 98, 99, 997, 998, 999), NULL, whole) AS code FROM delivered_cells)
        USING (file_id)
    GROUP BY ALL
), parents AS (
    FROM lines
    WHERE table_name = 'Collisions'
        AND (latitude IS NULL OR longitude IS NULL
            OR (latitude BETWEEN 49.8 AND 60.9 AND longitude BETWEEN -8.7 AND 1.8))
), children AS (
    FROM lines
    WHERE table_name <> 'Collisions'
    QUALIFY NOT key_complete OR line_no = min(line_no)
        OVER (PARTITION BY delivery, table_name, collision_index, vehicle_reference, casualty_reference)
)
FROM parents UNION ALL FROM children
