WITH fact AS ({{fact_arrivals}}), dates AS ({{dim_arrival_date}}), country AS ({{dim_country}}),
     visa AS ({{dim_visa}}), demo AS ({{dim_demographics}}),
     ca AS (SELECT count(*) AS n FROM {{clean_arrivals}}),
     cd AS (SELECT count(*) AS n FROM {{clean_demographics}}),
     r AS (
  SELECT 'not_empty' AS check_name, 'immigration_fact' AS table_name, count(*) AS observed,
         CAST(NULL AS BIGINT) AS expected FROM fact
  UNION ALL SELECT 'not_empty', 'immigration_arrdate', count(*), NULL FROM dates
  UNION ALL SELECT 'not_empty', 'country', count(*), NULL FROM country
  UNION ALL SELECT 'not_empty', 'visa', count(*), NULL FROM visa
  UNION ALL SELECT 'not_empty', 'demographics', count(*), NULL FROM demo
  UNION ALL SELECT 'count_parity', 'immigration_fact', (SELECT count(*) FROM fact), (SELECT n FROM ca)
  UNION ALL SELECT 'count_parity', 'demographics', (SELECT count(*) FROM demo), (SELECT n FROM cd)
  UNION ALL SELECT 'unique_key', 'visa',
         count(*) FILTER (WHERE visa_type_key IS NULL) + count(visa_type_key) - count(DISTINCT visa_type_key), 0 FROM visa
  UNION ALL SELECT 'unique_key', 'immigration_arrdate', count(*) FILTER (WHERE id IS NULL) + count(id) - count(DISTINCT id), 0 FROM dates
  UNION ALL SELECT 'unique_key', 'country',
         greatest(count(*) FILTER (WHERE country_code IS NULL) - 1, 0) + count(country_code) - count(DISTINCT country_code), 0 FROM country
  UNION ALL SELECT 'unique_key', 'demographics', count(*) FILTER (WHERE id IS NULL) + count(id) - count(DISTINCT id), 0 FROM demo
  UNION ALL SELECT 'foreign_key', 'immigration_fact.visa_type_key', count(*), 0 FROM fact
         WHERE visa_type_key IS NOT NULL
           AND visa_type_key NOT IN (SELECT visa_type_key FROM visa WHERE visa_type_key IS NOT NULL)
  UNION ALL SELECT 'foreign_key', 'immigration_fact.arrdate', count(*), 0 FROM fact
         WHERE arrdate IS NOT NULL AND arrdate NOT IN (SELECT arrdate FROM dates WHERE arrdate IS NOT NULL)
)
SELECT check_name, table_name, CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected,
       CASE WHEN expected IS NULL THEN observed > 0 ELSE observed = expected END AS passed
FROM r
