SELECT upper(trim(Country)) AS country, CAST(month(CAST(dt AS DATE)) AS INTEGER) AS month,
       avg(AverageTemperature) AS mean_temperature, CAST(count(*) AS BIGINT) AS readings
FROM {{clean_temperatures}} GROUP BY 1, 2
