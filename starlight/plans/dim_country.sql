WITH codes AS (SELECT DISTINCT i94res FROM {{clean_arrivals}}),
means AS (
  SELECT upper(trim(Country)) AS k, avg(AverageTemperature) AS average_temperature
  FROM {{clean_temperatures}} GROUP BY 1
),
named AS (
  SELECT codes.i94res, rtrim(cc.Name) AS country_name
  FROM codes LEFT JOIN country_codes cc ON codes.i94res = cc.Code
)
SELECT CAST(i94res AS INTEGER) AS country_code, country_name, means.average_temperature
FROM named LEFT JOIN means ON upper(trim(named.country_name)) = means.k
