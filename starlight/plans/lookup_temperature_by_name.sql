WITH m AS (
  SELECT Country, avg(AverageTemperature) AS average_temperature FROM {{clean_temperatures}} GROUP BY Country
)
SELECT cc.Code, cc.Name, m.average_temperature FROM country_codes cc LEFT JOIN m ON cc.Name = m.Country
