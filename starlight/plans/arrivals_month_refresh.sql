-- Loading months 1-12 in order (then 12 again) gives each visa type the month
-- of its first appearance; keys follow that month, then the type, NULL last.
WITH c AS (
  SELECT * FROM {{clean_arrivals}}
  WHERE i94mon IN (1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0, 12.0)
), v AS (
  SELECT visatype, CAST(min(i94mon) AS INTEGER) AS first_month, count(*) AS n FROM c GROUP BY visatype
)
SELECT visatype,
       CAST(row_number() OVER (ORDER BY first_month, visatype ASC NULLS LAST) AS BIGINT) AS visa_type_key,
       first_month,
       CAST(CASE WHEN visatype IS NULL THEN 0 ELSE n END AS BIGINT) AS fact_rows
FROM v
