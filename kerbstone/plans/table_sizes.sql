-- uses: columns_profile_csv, key_integrity
SELECT
    table_name,
    row_count,
    count(*) AS column_count,
    sum(memory_bytes)::BIGINT AS memory_bytes,
    round_even(sum(memory_bytes) / 1048576, 2) AS memory_mb
FROM columns_profile_csv JOIN key_integrity USING (table_name)
WHERE key_kind = 'primary'
GROUP BY table_name, row_count
