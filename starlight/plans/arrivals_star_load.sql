SELECT 'visa' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {{dim_visa}}
UNION ALL SELECT 'immigration_arrdate', count(*) FROM {{dim_arrival_date}}
UNION ALL SELECT 'country', count(*) FROM {{dim_country}}
UNION ALL SELECT 'immigration_fact', count(*) FROM {{clean_arrivals}}
