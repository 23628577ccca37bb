WITH d AS (
  SELECT CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0
               AND arrdate >= -715509 AND arrdate < 2936550
              THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrdate, "count"
  FROM {{clean_arrivals}}
), g AS (
  SELECT arrdate, CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals FROM d WHERE arrdate IS NOT NULL GROUP BY 1
)
SELECT arrdate, CAST(dayofweek(arrdate) + 1 AS INTEGER) AS arrival_weekday, arrivals,
       CAST(sum(arrivals) OVER (ORDER BY arrdate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_arrivals
FROM g
