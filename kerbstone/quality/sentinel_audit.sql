-- uses: column_types
WITH cells AS (
    SELECT 'Collisions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM collisions) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'Vehicles', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicles) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'Casualties', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM casualties) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), totals AS (
    SELECT table_name, column_name, count(*) AS table_rows, count(*) - count(cell) AS nulls_before
    FROM cells GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    cell::BIGINT AS sentinel,
    count(*) AS cells,
    count(*) / table_rows AS row_share,
    nulls_before,
    (nulls_before + sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS nulls_after
FROM cells JOIN totals USING (table_name, column_name) JOIN column_types USING (table_name, column_name)
WHERE dtype = 'bigint' AND cell IN ('-1', '97', '98', '99', '997', '998', '999')
GROUP BY table_name, column_name, cell, table_rows, nulls_before
