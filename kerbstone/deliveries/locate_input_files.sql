-- uses: release_tables
WITH candidates AS (
    SELECT *, lower(string_split(file_path, '/')[-1]) AS name
    FROM delivery_files
    WHERE file_path LIKE '%.csv' OR file_path LIKE '%.CSV'
), winners AS (
    SELECT
        wanted.delivery,
        table_name,
        CASE WHEN name IS NULL THEN 'missing' WHEN name = lower(table_name) || '.csv' THEN 'exact' ELSE 'partial' END
            AS match_kind,
        file_id,
        file_path
    FROM (SELECT DISTINCT delivery, table_name FROM delivery_files, release_tables) AS wanted
    LEFT JOIN candidates ON candidates.delivery = wanted.delivery AND contains(name, lower(table_name))
    QUALIFY row_number() OVER (PARTITION BY wanted.delivery, table_name ORDER BY match_kind, file_path, file_id) = 1
)
SELECT *, count(file_id) OVER (PARTITION BY delivery) = 3 AS delivery_complete FROM winners
