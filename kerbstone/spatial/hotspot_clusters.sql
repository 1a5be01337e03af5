-- uses: close_collisions
WITH RECURSIVE near AS (
    SELECT a.source_row, a.collision_index, b.source_row AS other, squared_distance
    FROM close_collisions
    WHERE squared_distance <= 30 * 30
), counted AS (
    SELECT source_row, collision_index, count(*) AS neighbours FROM near GROUP BY ALL
), near_cores AS (
    FROM near WHERE other IN (SELECT source_row FROM counted WHERE neighbours >= 5)
), reached(origin, core) AS (
    SELECT source_row, source_row FROM near_cores GROUP BY source_row HAVING source_row = min(other)
    UNION
    SELECT origin, other FROM reached JOIN near_cores ON source_row = core
), anchors AS (
    SELECT source_row, first(other ORDER BY squared_distance, other) AS core FROM near_cores GROUP BY ALL
)
SELECT
    counted.*,
    CASE WHEN neighbours >= 5 THEN 'core' WHEN core IS NOT NULL THEN 'border' ELSE 'noise' END AS point_kind,
    cluster_id
FROM counted
LEFT JOIN anchors USING (source_row)
LEFT JOIN (SELECT core, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (core)
