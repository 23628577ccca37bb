SELECT 'arrivals' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM arrivals
UNION ALL SELECT 'temperatures', count(*) FROM temperatures
UNION ALL SELECT 'demographics', count(*) FROM demographics
UNION ALL SELECT 'airports', count(*) FROM airports
UNION ALL SELECT 'country_codes', count(*) FROM country_codes
UNION ALL SELECT 'label_lines', count(*) FROM label_lines
