-- Cleaned temperatures: text date, upper-case country, both measures present,
-- one reading per (dt, City, Country), the smallest on the remaining columns.
SELECT dt, AverageTemperature, AverageTemperatureUncertainty, City, Country, Latitude, Longitude
FROM (
  SELECT CAST(dt AS VARCHAR) AS dt, AverageTemperature, AverageTemperatureUncertainty, City,
         upper(Country) AS Country, Latitude, Longitude,
         row_number() OVER (PARTITION BY CAST(dt AS VARCHAR), City, upper(Country)
                            ORDER BY AverageTemperature ASC NULLS LAST,
                                     AverageTemperatureUncertainty ASC NULLS LAST,
                                     Latitude ASC NULLS LAST, Longitude ASC NULLS LAST) AS rn
  FROM temperatures
  WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
    AND AverageTemperatureUncertainty IS NOT NULL AND NOT isnan(AverageTemperatureUncertainty)
) WHERE rn = 1
