SELECT * FROM temperatures
WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
  AND AverageTemperatureUncertainty IS NOT NULL AND NOT isnan(AverageTemperatureUncertainty)
