-- uses: vehicles_nulled
SELECT * FROM vehicles_nulled
QUALIFY source_row = min(source_row) OVER (PARTITION BY collision_index, vehicle_reference)
