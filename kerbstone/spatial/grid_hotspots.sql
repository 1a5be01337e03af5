-- uses: dated_collisions
WITH yearly AS (
    SELECT
        police_force,
        floor(easting / 500)::BIGINT AS cell_x,
        floor(northing / 500)::BIGINT AS cell_y,
        year,
        count(*) FILTER (collision_year = year) AS size,
        count(*) FILTER (collision_year = year AND is_severe) AS bad
    FROM dated_collisions, range(2020, 2025) AS years(year)
    WHERE collision_year BETWEEN 2020 AND 2024 AND police_force + easting + northing IS NOT NULL
    GROUP BY ALL
)
SELECT
    police_force,
    row_number() OVER (PARTITION BY police_force ORDER BY sum(size) DESC, sum(bad) DESC, cell_x, cell_y) AS cell_rank,
    cell_x,
    cell_y,
    sum(size)::BIGINT AS collisions,
    sum(bad)::BIGINT AS severe,
    count(*) FILTER (size > 0) AS active_years,
    round(regr_slope(size, year), 1) + 0 AS yearly_slope
FROM yearly
GROUP BY police_force, cell_x, cell_y
QUALIFY cell_rank <= 10
