-- uses: dated_collisions
WITH stretches AS (
    SELECT
        upper(trim(district_code, ' ')) AS district_code,
        upper(trim(road_name, ' ')) AS road_name,
        count(*) AS collisions,
        count(*) FILTER (is_severe) AS severe
    FROM dated_collisions
    GROUP BY 1, 2
)
SELECT *, row_number() OVER worst_first AS road_rank,
    sum(severe) OVER worst_first / sum(severe) OVER () AS cumulative_share
FROM stretches
WHERE severe > 0 AND district_code NOT IN ('', '-1') AND road_name NOT IN ('', '-1')
WINDOW worst_first AS (ORDER BY severe DESC, collisions DESC, district_code, road_name)
