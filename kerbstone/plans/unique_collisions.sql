-- uses: collisions_clean
SELECT * FROM collisions_clean QUALIFY source_row = min(source_row) OVER (PARTITION BY collision_index)
