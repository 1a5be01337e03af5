-- uses: unique_vehicles, unique_casualties
WITH kinds AS (
    SELECT collision_index, vehicle_type, count(*) AS size, min(vehicle_reference) AS only_one
    FROM unique_vehicles
    WHERE vehicle_type IS NOT NULL
    GROUP BY ALL
), others AS (
    SELECT source_row, vehicle_type
    FROM unique_casualties JOIN kinds USING (collision_index)
    WHERE casualty_type = 0 OR size > 1 OR only_one IS DISTINCT FROM vehicle_reference
)
SELECT
    casualty_type,
    vehicle_type AS other_vehicle_type,
    count(*) AS casualties,
    count(*) FILTER (casualty_severity = 1) AS fatal,
    count(*) FILTER (casualty_severity = 2) AS serious
FROM unique_casualties LEFT JOIN others USING (source_row)
WHERE collision_index IS NOT NULL
GROUP BY ALL
