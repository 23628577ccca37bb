WITH d AS (
  SELECT i94port AS port,
         CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0
               AND arrdate >= -715509 AND arrdate < 2936550
              THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrdate, "count"
  FROM {{clean_arrivals}}
), g AS (
  SELECT port, arrdate, CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals FROM d WHERE arrdate IS NOT NULL GROUP BY 1, 2
)
SELECT port, arrdate, arrivals,
       sum(arrivals) OVER (PARTITION BY port ORDER BY arrdate
                           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0 AS trailing_mean
FROM g
