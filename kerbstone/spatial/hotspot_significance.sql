-- uses: collisions_clean
WITH cells AS (
    SELECT floor(easting / 1000)::BIGINT AS cell_x, floor(northing / 1000)::BIGINT AS cell_y, count(*) AS size
    FROM collisions_clean
    WHERE easting + northing IS NOT NULL
    GROUP BY ALL
), blocks AS (
    SELECT a.cell_x, a.cell_y, a.size, count(*) AS w, sum(near.size)::BIGINT AS b
    FROM (FROM cells, range(-1, 2) AS steps_x(dx), range(-1, 2) AS steps_y(dy)) a
    JOIN cells near ON near.cell_x = a.cell_x + dx AND near.cell_y = a.cell_y + dy
    GROUP BY ALL
)
SELECT
    cell_x,
    cell_y,
    size AS collisions,
    w AS block_cells,
    b AS block_collisions,
    CASE WHEN s > 0 AND w < n THEN (b - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z_score,
    coalesce(z_score > 1.96, false) AS is_hot
FROM blocks, (SELECT count(*) AS n, avg(size) AS m, stddev_pop(size) AS s FROM cells)
