SELECT Country, avg(AverageTemperature) FILTER (WHERE NOT isnan(AverageTemperature)) AS average_temperature,
       CAST(count(AverageTemperature) FILTER (WHERE NOT isnan(AverageTemperature)) AS BIGINT) AS readings
FROM temperatures GROUP BY Country
