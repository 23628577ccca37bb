WITH a AS (
  SELECT 'arrivals' AS table_name, 'cicid' AS key_columns,
         count(*) FILTER (WHERE cicid IS NULL) AS null_keys,
         count(*) FILTER (WHERE cicid IS NOT NULL) - count(DISTINCT cicid) AS repeated_rows
  FROM arrivals
  UNION ALL
  SELECT 'temperatures', 'dt, City, Country',
         count(*) FILTER (WHERE dt IS NULL OR City IS NULL OR Country IS NULL),
         count(*) FILTER (WHERE dt IS NOT NULL AND City IS NOT NULL AND Country IS NOT NULL)
           - (SELECT count(*) FROM (SELECT DISTINCT dt, City, Country FROM temperatures
                                    WHERE dt IS NOT NULL AND City IS NOT NULL AND Country IS NOT NULL))
  FROM temperatures
  UNION ALL
  SELECT 'demographics', 'city, state, state_code, race',
         count(*) FILTER (WHERE city IS NULL OR state IS NULL OR state_code IS NULL OR race IS NULL),
         count(*) FILTER (WHERE city IS NOT NULL AND state IS NOT NULL AND state_code IS NOT NULL AND race IS NOT NULL)
           - (SELECT count(*) FROM (SELECT DISTINCT city, state, state_code, race FROM demographics
              WHERE city IS NOT NULL AND state IS NOT NULL AND state_code IS NOT NULL AND race IS NOT NULL))
  FROM demographics
  UNION ALL
  SELECT 'airports', 'ident', count(*) FILTER (WHERE ident IS NULL),
         count(*) FILTER (WHERE ident IS NOT NULL) - count(DISTINCT ident)
  FROM airports
  UNION ALL
  SELECT 'country_codes', 'Code', count(*) FILTER (WHERE Code IS NULL),
         count(*) FILTER (WHERE Code IS NOT NULL) - count(DISTINCT Code)
  FROM country_codes
)
SELECT table_name, key_columns, CAST(null_keys AS BIGINT) AS null_keys,
       CAST(repeated_rows AS BIGINT) AS repeated_rows, null_keys = 0 AND repeated_rows = 0 AS passed
FROM a
