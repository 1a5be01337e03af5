-- uses: version_cells, column_types
SELECT
    column_name,
    count(cell) FILTER (NOT updated) AS non_null_before,
    count(cell) FILTER (updated) AS non_null_after,
    100 * avg((cell IS NULL)::INTEGER) FILTER (NOT updated) AS null_pct_before,
    100 * avg((cell IS NULL)::INTEGER) FILTER (updated) AS null_pct_after,
    count(DISTINCT cell) FILTER (NOT updated) AS nunique_before,
    count(DISTINCT cell) FILTER (updated) AS nunique_after,
    non_null_before <> non_null_after OR nunique_before <> nunique_after AS changed
FROM column_types LEFT JOIN version_cells USING (column_name)
WHERE table_name = 'Collisions'
GROUP BY column_name
