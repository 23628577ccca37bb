WITH a AS (
  SELECT country_residence_code AS code, month(arrdate) AS m, coalesce(sum("count"), 0) AS a FROM {{fact_arrivals}} GROUP BY ALL
), t AS (
  SELECT upper(trim(Country)) AS k, month(CAST(dt AS DATE)) AS m, avg(AverageTemperature) AS t FROM {{clean_temperatures}} GROUP BY ALL
), g AS (
  SELECT c.country_code, c.country_name, t.m, t.t, coalesce(a.a, 0) AS a
  FROM {{dim_country}} c JOIN t ON upper(trim(c.country_name)) = t.k LEFT JOIN a ON a.code = c.country_code AND a.m = t.m
)
SELECT country_code, country_name, CAST(count(*) AS INTEGER) AS months, CAST(sum(a) AS BIGINT) AS arrivals,
       CASE WHEN sum(a) > 0 THEN CAST(arg_max(m, a * 100 - m) AS INTEGER) END AS peak_month,
       CASE WHEN stddev_samp(a) > 0 AND stddev_samp(t) > 0 THEN covar_samp(a, t) / (stddev_samp(a) * stddev_samp(t)) END AS correlation
FROM g GROUP BY country_code, country_name
