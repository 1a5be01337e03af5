-- uses: dated_collisions
SELECT
    zoom,
    floor(2 ** zoom * (longitude + 180) / 360)::BIGINT AS tile_x,
    floor(2 ** zoom * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2)::BIGINT AS tile_y,
    count(*) AS collisions,
    count(*) FILTER (is_severe) AS severe,
    avg(latitude) AS mean_latitude,
    avg(longitude) AS mean_longitude
FROM dated_collisions, range(6, 16, 3) AS zooms(zoom)
WHERE latitude + longitude IS NOT NULL
GROUP BY ALL
