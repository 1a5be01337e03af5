-- uses: updates_clean
SELECT * FROM updates_clean
QUALIFY row_number() OVER (PARTITION BY collision_index ORDER BY changed_at DESC, update_id DESC) = 1
