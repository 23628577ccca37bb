WITH d AS (
  SELECT i94port,
         CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0
               AND arrdate >= -715509 AND arrdate < 2936550
              THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS d, "count"
  FROM {{clean_arrivals}}
), g AS (
  SELECT i94port AS port, CAST(dayofweek(d) + 1 AS INTEGER) AS weekday, CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals
  FROM d WHERE d IS NOT NULL GROUP BY 1, 2
)
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY port) AS share_of_port FROM g
