-- The three tables, in the order of the reports.
SELECT * FROM (VALUES (1, 'Collisions'), (2, 'Vehicles'), (3, 'Casualties')) AS tables(table_no, table_name)
