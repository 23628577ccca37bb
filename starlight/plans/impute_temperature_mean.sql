WITH m AS (
  SELECT Country, dt, avg(AverageTemperature) FILTER (WHERE NOT isnan(AverageTemperature)) AS mean
  FROM temperatures GROUP BY Country, dt
)
SELECT t.dt,
       CASE WHEN t.AverageTemperature IS NULL OR isnan(t.AverageTemperature) THEN m.mean
            ELSE t.AverageTemperature END AS AverageTemperature,
       t.AverageTemperatureUncertainty, t.City, t.Country, t.Latitude, t.Longitude
FROM temperatures t LEFT JOIN m ON t.Country IS NOT DISTINCT FROM m.Country AND t.dt IS NOT DISTINCT FROM m.dt
