WITH m AS (
  SELECT upper(trim(Country)) AS k, avg(AverageTemperature) AS average_temperature
  FROM temperatures WHERE NOT isnan(AverageTemperature) GROUP BY 1
)
SELECT cc.Code, trim(cc.Name) AS Name, m.average_temperature
FROM country_codes cc LEFT JOIN m ON upper(trim(cc.Name)) = m.k
