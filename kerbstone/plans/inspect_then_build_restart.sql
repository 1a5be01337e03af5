-- uses: column_types, collisions_clean, vehicles_enriched, casualties_enriched
SELECT 'columns_profile_csv' AS stage, 1::BIGINT AS stage_no, 1::BIGINT AS finished_in_run, count(*) AS row_count
FROM column_types
UNION ALL SELECT 'collisions_clean', 2, 1, count(*) FROM collisions_clean
UNION ALL SELECT 'vehicles_enriched', 3, 2, count(*) FROM vehicles_enriched
UNION ALL SELECT 'casualties_enriched', 4, 2, count(*) FROM casualties_enriched
