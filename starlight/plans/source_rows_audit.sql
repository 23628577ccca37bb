WITH n AS (
  SELECT 'arrivals' AS t, (SELECT count(*) FROM arrivals) AS raw, (SELECT count(*) FROM {{clean_arrivals}}) AS kept,
         (SELECT count(*) FROM arrivals a WHERE (SELECT count(*) FROM (SELECT unnest([
            CAST(nullif(cicid, 'nan') AS VARCHAR), CAST(nullif(i94yr, 'nan') AS VARCHAR), CAST(nullif(i94mon, 'nan') AS VARCHAR),
            CAST(nullif(i94cit, 'nan') AS VARCHAR), CAST(nullif(i94res, 'nan') AS VARCHAR), i94port,
            CAST(nullif(arrdate, 'nan') AS VARCHAR), CAST(nullif(i94mode, 'nan') AS VARCHAR), i94addr,
            CAST(nullif(depdate, 'nan') AS VARCHAR), CAST(nullif(i94bir, 'nan') AS VARCHAR), CAST(nullif(i94visa, 'nan') AS VARCHAR),
            CAST(nullif("count", 'nan') AS VARCHAR), dtadfile, entdepa, entdepd, entdepu, matflag, CAST(nullif(biryear, 'nan') AS VARCHAR),
            dtaddto, gender, insnum, airline, CAST(nullif(admnum, 'nan') AS VARCHAR), fltno, visatype]) AS x) WHERE x IS NOT NULL) = 0) AS incomplete
  UNION ALL
  SELECT 'temperatures', (SELECT count(*) FROM temperatures), (SELECT count(*) FROM {{clean_temperatures}}),
         (SELECT count(*) FROM temperatures WHERE coalesce(isnan(AverageTemperature), true) OR coalesce(isnan(AverageTemperatureUncertainty), true))
  UNION ALL
  SELECT 'demographics', (SELECT count(*) FROM demographics), (SELECT count(*) FROM {{clean_demographics}}),
         (SELECT count(*) FROM demographics WHERE city IS NULL OR state IS NULL OR coalesce(isnan(median_age), true)
            OR male_population IS NULL OR female_population IS NULL OR total_population IS NULL OR number_of_veterans IS NULL
            OR foreign_born IS NULL OR coalesce(isnan(average_household_size), true) OR state_code IS NULL OR race IS NULL OR "count" IS NULL)
)
SELECT t AS table_name, 'kept' AS outcome, kept AS row_count FROM n
UNION ALL SELECT t, 'incomplete', incomplete FROM n
UNION ALL SELECT t, 'repeated', raw - kept - incomplete FROM n
