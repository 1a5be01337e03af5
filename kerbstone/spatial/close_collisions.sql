-- Every pair of clean collisions up to 100 metres apart, each row with itself included.
-- uses: dated_collisions
WITH placed AS (
    SELECT
        source_row, collision_index, police_force, day, minute, is_severe, easting, northing,
        floor(easting / 100) AS cell_x, floor(northing / 100) AS cell_y
    FROM dated_collisions
)
SELECT a, b, (a.easting - b.easting) ** 2 + (a.northing - b.northing) ** 2 AS squared_distance
FROM (SELECT placed AS a, cell_x + dx AS x, cell_y + dy AS y
    FROM placed, range(-1, 2) AS xs(dx), range(-1, 2) AS ys(dy))
JOIN placed b ON b.cell_x = x AND b.cell_y = y
WHERE squared_distance <= 100 * 100
