-- uses: vehicles_nulled
WITH measured AS (
    SELECT
        vehicle_type,
        column_name,
        value,
        quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY vehicle_type, column_name) AS q
    FROM vehicles_nulled UNPIVOT (value FOR column_name IN (age_of_driver, age_of_vehicle, engine_capacity_cc))
)
SELECT
    vehicle_type,
    column_name,
    count(*) AS value_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_dev,
    q[1] AS q1,
    q[2] AS q2,
    q[3] AS q3,
    count(*) FILTER (q[1] - value > 1.5 * (q[3] - q[1]) OR value - q[3] > 1.5 * (q[3] - q[1])) AS outliers
FROM measured
GROUP BY vehicle_type, column_name, q
