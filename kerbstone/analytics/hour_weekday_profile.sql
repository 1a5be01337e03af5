-- uses: dated_collisions
SELECT
    area AS urban_or_rural_area,
    weekday,
    hour_of_day,
    count(day) AS collisions,
    count(*) FILTER (is_severe) AS severe,
    count(day) / nullif(sum(count(day)) OVER (PARTITION BY area), 0) AS area_share
FROM (FROM range(1, 3) AS areas(area), range(1, 8) AS days(weekday), range(24) AS hours(hour_of_day))
LEFT JOIN dated_collisions ON urban_or_rural_area = area AND dayofweek(day) + 1 = weekday AND minute // 60 = hour_of_day
GROUP BY area, weekday, hour_of_day
