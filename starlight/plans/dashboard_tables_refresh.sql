WITH f AS (
  SELECT arrdate, i94port AS port, CASE WHEN NOT isnan(i94mode) THEN CAST(i94mode AS INTEGER) END AS mode,
         CASE WHEN NOT isnan(i94bir) THEN CAST(floor(i94bir / 10) * 10 AS INTEGER) END AS age_band, v.visatype,
         CASE WHEN NOT isnan(country_residence_code) THEN CAST(country_residence_code AS INTEGER) END AS country_code, "count"
  FROM {{fact_arrivals}} a LEFT JOIN {{dim_visa}} v ON a.visa_type_key = v.visa_type_key
), r AS (
  SELECT 'month' AS question, year(arrdate) AS arrival_year, month(arrdate) AS arrival_month, NULL AS arrdate, NULL AS port,
         NULL AS mode, NULL AS age_band, NULL AS visatype, NULL AS country_code, sum("count") AS arrivals FROM f GROUP BY ALL
  UNION ALL SELECT 'date', NULL, NULL, arrdate, NULL, NULL, NULL, NULL, NULL, sum("count") FROM f GROUP BY arrdate
  UNION ALL SELECT 'port_mode', NULL, NULL, NULL, port, mode, NULL, NULL, NULL, sum("count") FROM f GROUP BY port, mode
  UNION ALL SELECT 'age_visa', NULL, NULL, NULL, NULL, NULL, age_band, visatype, NULL, sum("count") FROM f GROUP BY age_band, visatype
  UNION ALL SELECT 'origin_climate', NULL, NULL, NULL, NULL, NULL, NULL, NULL, country_code, sum("count") FROM f GROUP BY country_code
)
SELECT question, arrival_year, arrival_month, arrdate, port, mode, age_band, visatype, r.country_code,
       c.average_temperature, CAST(coalesce(arrivals, 0) AS BIGINT) AS arrivals
FROM r LEFT JOIN {{dim_country}} c ON r.question = 'origin_climate' AND r.country_code = c.country_code
