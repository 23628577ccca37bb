WITH t AS (
  SELECT i94yr, i94mon,
         i94yr IS NOT NULL AND NOT isnan(i94yr) AND NOT isinf(i94yr) AND i94yr = floor(i94yr)
           AND i94mon IS NOT NULL AND NOT isnan(i94mon) AND NOT isinf(i94mon) AND i94mon = floor(i94mon)
           AND i94mon BETWEEN 1 AND 12 AS good
  FROM arrivals
)
SELECT CASE WHEN good THEN 'staged' ELSE 'quarantine' END AS destination,
       CASE WHEN i94yr IS NOT NULL AND NOT isnan(i94yr) AND NOT isinf(i94yr) AND i94yr = floor(i94yr) THEN CAST(i94yr AS INTEGER) END AS i94yr,
       CASE WHEN i94mon IS NOT NULL AND NOT isnan(i94mon) AND NOT isinf(i94mon) AND i94mon = floor(i94mon) THEN CAST(i94mon AS INTEGER) END AS i94mon,
       CAST(count(*) AS BIGINT) AS rows
FROM t GROUP BY 1, 2, 3
