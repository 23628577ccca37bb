SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, City, Country
      ORDER BY AverageTemperature ASC NULLS LAST, AverageTemperatureUncertainty ASC NULLS LAST,
               Latitude ASC NULLS LAST, Longitude ASC NULLS LAST) AS rn
  FROM temperatures
) WHERE rn = 1
