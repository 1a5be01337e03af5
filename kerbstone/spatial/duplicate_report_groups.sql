-- uses: close_collisions
WITH RECURSIVE links AS (
    SELECT a.source_row AS one, b.source_row AS other
    FROM close_collisions
    WHERE a.police_force = b.police_force AND abs(1440 * (a.day - b.day) + a.minute - b.minute) <= 30
), reached(source_row, member) AS (
    SELECT one, other FROM links
    UNION
    SELECT source_row, other FROM reached JOIN links ON one = member
)
SELECT source_row, collision_index, min(member) AS group_id, count(*) AS group_size
FROM reached JOIN collisions USING (source_row)
GROUP BY ALL
HAVING group_size > 1
