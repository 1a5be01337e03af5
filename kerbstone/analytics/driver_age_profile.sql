-- uses: vehicles_enriched
SELECT
    vehicle_type,
    CASE WHEN age_of_driver BETWEEN 0 AND 110 THEN age_of_driver // 10 * 10 END AS age_band,
    count(*) AS vehicles,
    count(*) / sum(count(*)) OVER (PARTITION BY vehicle_type) AS type_share,
    count(*) FILTER (collision_severity BETWEEN 1 AND 3) AS known_severity,
    count(*) FILTER (collision_severity IN (1, 2)) / nullif(known_severity, 0) AS severe_share
FROM vehicles_enriched
GROUP BY vehicle_type, age_band
