WITH d AS (
  SELECT DISTINCT CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0
                        AND arrdate >= -715509 AND arrdate < 2936550
                       THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrdate
  FROM {{clean_arrivals}}
)
SELECT arrdate,
       CAST(dayofmonth(arrdate) AS INTEGER) AS arrival_day,
       CAST(weekofyear(arrdate) AS INTEGER) AS arrival_week,
       CAST(month(arrdate) AS INTEGER) AS arrival_month,
       CAST(year(arrdate) AS INTEGER) AS arrival_year,
       CAST(dayofweek(arrdate) + 1 AS INTEGER) AS arrival_weekday,
       CAST(row_number() OVER (ORDER BY arrdate ASC NULLS LAST) AS BIGINT) AS id
FROM d
