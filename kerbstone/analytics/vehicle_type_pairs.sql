-- uses: vehicles_enriched
WITH kinds AS (
    SELECT collision_index, collision_severity, vehicle_type, count(*) AS size FROM vehicles_enriched GROUP BY ALL
)
SELECT
    a.vehicle_type AS type_a,
    b.vehicle_type AS type_b,
    sum(if(a.vehicle_type = b.vehicle_type, a.size * (a.size - 1) // 2, a.size * b.size))::BIGINT AS vehicle_pairs,
    count(*) AS collisions,
    count(*) FILTER (a.collision_severity IN (1, 2)) AS severe
FROM kinds a JOIN kinds b USING (collision_index)
WHERE a.vehicle_type < b.vehicle_type OR (a.vehicle_type = b.vehicle_type AND a.size > 1)
GROUP BY 1, 2
