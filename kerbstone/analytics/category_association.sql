-- uses: collisions_clean, categorical_columns, column_types
WITH names AS (
    SELECT column_name FROM categorical_columns JOIN column_types USING (column_name) WHERE table_name = 'Collisions'
), cells AS (
    SELECT source_row, name, value
    FROM collisions_clean UNPIVOT (value FOR name IN (
        collision_severity, day_of_week, light_conditions, road_type, speed_limit, urban_or_rural_area,
        weather_conditions
    ))
), seen AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y, count(*) AS observed
    FROM cells a JOIN cells b USING (source_row)
    GROUP BY ALL
), grid AS (
    SELECT *, with_x * with_y / n AS expected
    FROM (SELECT column_a, column_b, sum(observed) AS n FROM seen GROUP BY ALL)
    JOIN (SELECT column_a, column_b, x, sum(observed) AS with_x FROM seen GROUP BY ALL) USING (column_a, column_b)
    JOIN (SELECT column_a, column_b, y, sum(observed) AS with_y FROM seen GROUP BY ALL) USING (column_a, column_b)
    LEFT JOIN seen USING (column_a, column_b, x, y)
)
SELECT
    column_a,
    column_b,
    coalesce(sum(observed), 0)::BIGINT AS row_count,
    count(DISTINCT x) AS levels_a,
    count(DISTINCT y) AS levels_b,
    if(least(levels_a, levels_b) > 1, sum((coalesce(observed, 0) - expected) ** 2 / expected), NULL) AS chi_square,
    sqrt(chi_square / (row_count * (least(levels_a, levels_b) - 1))) AS strength
FROM (SELECT a.column_name AS column_a, b.column_name AS column_b
    FROM names a JOIN names b ON a.column_name < b.column_name)
LEFT JOIN grid USING (column_a, column_b)
GROUP BY column_a, column_b
