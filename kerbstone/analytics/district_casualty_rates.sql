-- uses: unique_collisions, unique_casualties
WITH hurt AS (
    SELECT upper(trim(district_code, ' ')) AS district_code, collision_year, p.source_row, casualty_severity
    FROM unique_casualties p JOIN unique_collisions c ON c.collision_index IS NOT DISTINCT FROM p.collision_index
)
SELECT
    district_code,
    collision_year,
    district_name,
    count(source_row) AS casualties,
    count(*) FILTER (casualty_severity IN (1, 2)) AS severe,
    CASE WHEN population > 0 THEN 100000 * count(source_row) / population END AS rate_per_100k,
    CASE WHEN population > 0 THEN rank() OVER (PARTITION BY collision_year ORDER BY rate_per_100k DESC NULLS LAST) END
        AS rate_rank
FROM (FROM districts, range(2020, 2025) AS years(collision_year))
LEFT JOIN hurt USING (district_code, collision_year)
GROUP BY district_code, collision_year, district_name, population
