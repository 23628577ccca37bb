SELECT 'not_empty' AS check_name, table_name, rows AS observed, rows > 0 AS passed
FROM {{row_count}}
