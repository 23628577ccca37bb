WITH d AS (
  SELECT DISTINCT CASE WHEN depdate IS NOT NULL AND NOT isnan(depdate) AND depdate <> 0
                        AND depdate >= -715509 AND depdate < 2936550
                       THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS dep_date
  FROM arrivals
)
SELECT dep_date, CAST(dayofmonth(dep_date) AS INTEGER) AS day, CAST(weekofyear(dep_date) AS INTEGER) AS iso_week,
       CAST(isoyear(dep_date) AS INTEGER) AS iso_week_year, CAST(month(dep_date) AS INTEGER) AS month,
       CAST(year(dep_date) AS INTEGER) AS year, CAST(dayofweek(dep_date) + 1 AS INTEGER) AS weekday
FROM d WHERE dep_date IS NOT NULL
