-- uses: casualties_nulled
SELECT * FROM casualties_nulled
QUALIFY source_row = min(source_row) OVER (PARTITION BY collision_index, vehicle_reference, casualty_reference)
