WITH per_code AS (
  SELECT i94res, CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals FROM {{clean_arrivals}} GROUP BY i94res
),
means AS (
  SELECT upper(trim(Country)) AS k, avg(AverageTemperature) AS average_temperature
  FROM {{clean_temperatures}} GROUP BY 1
),
named AS (
  SELECT p.i94res, rtrim(cc.Name) AS country_name, p.arrivals
  FROM per_code p LEFT JOIN country_codes cc ON p.i94res = cc.Code
)
SELECT CAST(i94res AS INTEGER) AS country_code, country_name, means.average_temperature, arrivals
FROM named LEFT JOIN means ON upper(trim(named.country_name)) = means.k
