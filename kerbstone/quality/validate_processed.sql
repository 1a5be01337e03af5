-- uses: collisions_clean, vehicles_enriched, casualties_enriched
WITH flags AS (
    SELECT
        'collisions_clean' AS output_name,
        collision_index IS NULL AS null_key,
        count(*) OVER (PARTITION BY collision_index) > 1 AS repeated_key,
        (abs(latitude) > 90 OR abs(longitude) > 180 OR collision_year NOT BETWEEN 2010 AND 2100) AS out_of_range,
        collision_severity NOT BETWEEN 1 AND 3 AS bad_severity
    FROM collisions_clean
    UNION ALL BY NAME
    SELECT
        'vehicles_enriched' AS output_name,
        collision_index IS NULL OR vehicle_reference IS NULL AS null_key,
        count(*) OVER (PARTITION BY collision_index, vehicle_reference) > 1 AS repeated_key,
        (abs(latitude) > 90 OR abs(longitude) > 180 OR collision_year_x NOT BETWEEN 2010 AND 2100
            OR collision_year_y NOT BETWEEN 2010 AND 2100 OR age_of_driver NOT BETWEEN 0 AND 110
            OR age_of_vehicle NOT BETWEEN 0 AND 80 OR engine_capacity_cc NOT BETWEEN 0 AND 12000) AS out_of_range,
        collision_severity NOT BETWEEN 1 AND 3 AS bad_severity,
        NOT EXISTS (FROM collisions_clean c WHERE c.collision_index IS NOT DISTINCT FROM v.collision_index)
            AS no_collision,
        collision_year_x <> collision_year_y AS year_conflict
    FROM vehicles_enriched v
    UNION ALL BY NAME
    SELECT
        'casualties_enriched' AS output_name,
        collision_index IS NULL OR vehicle_reference IS NULL OR casualty_reference IS NULL AS null_key,
        count(*) OVER (PARTITION BY collision_index, vehicle_reference, casualty_reference) > 1 AS repeated_key,
        (abs(latitude) > 90 OR abs(longitude) > 180 OR collision_year NOT BETWEEN 2010 AND 2100) AS out_of_range,
        collision_severity NOT BETWEEN 1 AND 3 AS bad_severity,
        NOT EXISTS (FROM collisions_clean c WHERE c.collision_index IS NOT DISTINCT FROM p.collision_index)
            AS no_collision,
        NOT EXISTS (
            FROM vehicles_enriched v
            WHERE v.collision_index IS NOT DISTINCT FROM p.collision_index
                AND v.vehicle_reference IS NOT DISTINCT FROM p.vehicle_reference
        ) AS no_vehicle
    FROM casualties_enriched p
), checks AS (
    SELECT output_name, unnest(['null_key', 'repeated_key', 'out_of_range', 'bad_severity'] || further) AS check_name
    FROM (VALUES
        ('collisions_clean', []),
        ('vehicles_enriched', ['no_collision', 'year_conflict']),
        ('casualties_enriched', ['no_collision', 'no_vehicle'])
    ) AS outputs(output_name, further)
)
SELECT output_name, check_name, count(*) FILTER (offends) AS failures, failures = 0 AS passed
FROM checks
LEFT JOIN (FROM flags UNPIVOT (offends FOR check_name IN (COLUMNS(* EXCLUDE output_name))))
    USING (output_name, check_name)
GROUP BY output_name, check_name
