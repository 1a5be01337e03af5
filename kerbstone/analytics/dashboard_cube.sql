-- uses: collisions_clean
SELECT
    grouping(collision_year, police_force, collision_severity, urban_or_rural_area) AS rolled_up,
    collision_year,
    police_force,
    collision_severity,
    urban_or_rural_area,
    count(*) AS collisions,
    sum(coalesce(number_of_vehicles, 0))::BIGINT AS vehicles,
    sum(coalesce(number_of_casualties, 0))::BIGINT AS casualties
FROM collisions_clean
GROUP BY CUBE (collision_year, police_force, collision_severity, urban_or_rural_area)
HAVING count(*) > 0
