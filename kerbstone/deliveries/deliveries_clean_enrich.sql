-- uses: kept_delivered_rows
WITH files AS (
    FROM csv_header_check LEFT JOIN file_headers USING (file_id)
), parents AS (
    FROM kept_delivered_rows WHERE table_name = 'Collisions'
), children AS (
    FROM kept_delivered_rows WHERE table_name <> 'Collisions'
), typed AS (
    SELECT p.delivery
    FROM children p
    JOIN children v
        ON v.delivery = p.delivery
        AND v.collision_index IS NOT DISTINCT FROM p.collision_index
        AND v.vehicle_reference IS NOT DISTINCT FROM p.vehicle_reference
    WHERE p.table_name = 'Casualties' AND p.names_vehicles
        AND v.table_name = 'Vehicles' AND v.names_vehicles AND v.vehicle_type IS NOT NULL
), verdicts AS (
    SELECT DISTINCT
        delivery AS name,
        CASE
            WHEN NOT delivery_complete THEN 'missing_file'
            WHEN delivery IN (SELECT delivery FROM files WHERE names IS NULL OR 'collision_index' NOT IN names)
                THEN 'missing_key'
            WHEN delivery IN (SELECT delivery FROM parents GROUP BY delivery, collision_index HAVING count(*) > 1)
                THEN 'refused'
            ELSE 'built'
        END AS status
    FROM locate_input_files
), built AS (
    SELECT
        name,
        (SELECT count(*) FROM parents WHERE delivery = name) AS collision_rows,
        (SELECT count(*) FROM children WHERE delivery = name AND table_name = 'Vehicles') AS vehicle_rows,
        (SELECT count(*) FROM children WHERE delivery = name AND table_name = 'Casualties') AS casualty_rows,
        (SELECT count(*) FROM typed WHERE delivery = name) AS typed_casualties
    FROM verdicts
    WHERE status = 'built'
)
SELECT name AS delivery, * EXCLUDE name FROM (FROM verdicts LEFT JOIN built USING (name))
