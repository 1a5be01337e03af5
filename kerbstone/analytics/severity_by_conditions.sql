-- uses: dated_collisions
WITH counts AS (
    SELECT factor, factor_value, count(*) AS n, count(*) FILTER (is_severe) AS k, 1.96::DOUBLE AS z
    FROM dated_collisions UNPIVOT INCLUDE NULLS (
        factor_value FOR factor IN (speed_limit, light_conditions, weather_conditions, road_type, urban_or_rural_area)
    )
    WHERE collision_severity BETWEEN 1 AND 3
    GROUP BY ALL
)
SELECT
    factor,
    factor_value,
    n AS collisions,
    k AS severe,
    k / n AS severe_share,
    if(k = 0, 0, (2 * k + z * z - z * sqrt(z * z + 4 * k * (n - k) / n)) / (2 * (n + z * z))) AS share_low,
    (2 * k + z * z + z * sqrt(z * z + 4 * k * (n - k) / n)) / (2 * (n + z * z)) AS share_high,
    k / n / nullif((sum(k) OVER whole - k) / nullif(sum(n) OVER whole - n, 0), 0) AS relative_risk
FROM counts
WINDOW whole AS (PARTITION BY factor)
