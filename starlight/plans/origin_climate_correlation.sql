WITH o AS (
  SELECT * FROM {{arrivals_by_origin_climate}}
  WHERE country_code IS NOT NULL AND average_temperature IS NOT NULL
), s AS (
  SELECT count(*) AS n, covar_samp(average_temperature, arrivals) AS cv,
         stddev_samp(average_temperature) AS st, stddev_samp(CAST(arrivals AS DOUBLE)) AS sa
  FROM o
)
SELECT CAST(n AS BIGINT) AS countries,
       CASE WHEN n >= 2 AND st > 0 AND sa > 0 THEN cv / (st * sa) END AS correlation
FROM s
