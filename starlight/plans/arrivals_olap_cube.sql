WITH f AS (
  SELECT CAST(year(arrdate) AS INTEGER) AS arrival_year, CAST(month(arrdate) AS INTEGER) AS arrival_month, v.visatype,
         CASE WHEN NOT isnan(country_residence_code) THEN CAST(country_residence_code AS INTEGER) END AS country_code, "count"
  FROM {{fact_arrivals}} a LEFT JOIN {{dim_visa}} v ON a.visa_type_key = v.visa_type_key
), c AS (
  SELECT grouping(arrival_month) = 1 AS all_months, grouping(visatype) = 1 AS all_visas,
         grouping(country_code) = 1 AS all_countries, arrival_year, arrival_month, visatype, country_code,
         CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals
  FROM f GROUP BY CUBE ((arrival_year, arrival_month), visatype, country_code)
)
SELECT c.* EXCLUDE (arrivals), n.country_name, c.arrivals
FROM c LEFT JOIN (SELECT country_code, min(country_name) AS country_name FROM {{dim_country}} GROUP BY 1) n
     ON c.country_code = n.country_code
