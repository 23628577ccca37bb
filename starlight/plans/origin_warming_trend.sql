WITH r AS (
  SELECT upper(trim(Country)) AS k, AverageTemperature AS t, year(CAST(dt AS DATE)) AS y,
         avg(AverageTemperature) OVER s AS mt, avg(year(CAST(dt AS DATE))) OVER s AS my
  FROM {{clean_temperatures}} WINDOW s AS (PARTITION BY upper(trim(Country)), City, Latitude, Longitude, month(CAST(dt AS DATE)))
), k AS (
  SELECT k, count(*) AS readings, sum((y - my) * (t - mt)) AS yt, sum((y - my) * (y - my)) AS yy FROM r GROUP BY k
), a AS (SELECT country_residence_code AS code, coalesce(sum("count"), 0) AS a FROM {{fact_arrivals}} GROUP BY ALL)
SELECT c.country_code, c.country_name, CAST(k.readings AS BIGINT) AS readings, CAST(a.a AS BIGINT) AS arrivals,
       CASE WHEN k.yy > 0 THEN 10 * k.yt / k.yy END AS warming_per_decade
FROM {{dim_country}} c JOIN k ON upper(trim(c.country_name)) = k.k LEFT JOIN a ON a.code = c.country_code
