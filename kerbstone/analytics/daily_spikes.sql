-- uses: force_calendar
SELECT
    police_force,
    day AS spike_date,
    collisions,
    median(collisions)
        OVER (PARTITION BY police_force, dayofweek(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
            AS baseline
FROM force_calendar
QUALIFY day >= DATE '2020-02-26' AND collisions >= 3 AND collisions > 2 * baseline
