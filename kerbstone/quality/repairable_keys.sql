-- uses: orphan_rows
SELECT
    o.collision_index,
    min(c.collision_index) AS repaired_index,
    count(*) FILTER (link = 'vehicle_to_collision') AS vehicle_rows,
    count(*) FILTER (link = 'casualty_to_collision') AS casualty_rows
FROM orphan_rows o
JOIN (SELECT DISTINCT collision_index FROM collisions) c
    ON upper(trim(c.collision_index, ' ')) = upper(trim(o.collision_index, ' '))
WHERE link <> 'casualty_to_vehicle'
GROUP BY o.collision_index
HAVING count(DISTINCT c.collision_index) = 1
