-- uses: nulled_cells, categorical_columns
WITH shares AS (
    SELECT column_name, year, cell, count(*) / sum(count(*)) OVER (PARTITION BY column_name, year) AS share
    FROM nulled_cells
    JOIN categorical_columns USING (column_name)
    JOIN (
        SELECT table_name, source_row, try_cast(cell AS BIGINT) AS year
        FROM nulled_cells
        WHERE column_name = 'collision_year'
    ) USING (table_name, source_row)
    WHERE year BETWEEN 2020 AND 2024
    GROUP BY column_name, year, cell
)
SELECT
    coalesce(now.column_name, past.column_name) AS column_name,
    coalesce(now.year, past.year + 1) AS collision_year,
    sum(abs(coalesce(now.share, 0) - coalesce(past.share, 0))) / 2 AS distance,
    count(*) - count(past.share) AS new_values,
    count(*) - count(now.share) AS lost_values
FROM shares now
FULL JOIN shares past
    ON now.column_name = past.column_name AND now.year = past.year + 1 AND now.cell IS NOT DISTINCT FROM past.cell
GROUP BY 1, 2
HAVING count(now.share) > 0 AND count(past.share) > 0
