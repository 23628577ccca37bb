WITH g AS (
  SELECT i94port AS port, airline, CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals
  FROM {{clean_arrivals}} WHERE i94mode = 1.0 GROUP BY 1, 2
)
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY port) AS share_of_port FROM g
