WITH states AS (SELECT DISTINCT code FROM {{label_catalog_extract}} WHERE format_name = 'i94addrl'),
months AS (
  SELECT make_date(CAST(i94yr AS INTEGER), CAST(i94mon AS INTEGER), 1) AS m FROM arrivals
  WHERE i94yr = floor(i94yr) AND i94mon = floor(i94mon) AND i94mon BETWEEN 1 AND 12 AND i94yr BETWEEN 1 AND 9999
), days AS (
  SELECT CAST(unnest(generate_series((SELECT min(m) FROM months), (SELECT last_day(max(m)) FROM months), INTERVAL 1 DAY)) AS DATE) AS day
), stays AS (
  SELECT CASE WHEN i94addr IS NULL OR s.code IS NOT NULL THEN i94addr ELSE '99' END AS state_code, "count",
         CASE WHEN NOT isnan(arrdate) AND arrdate <> 0 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS a,
         CASE WHEN NOT isnan(depdate) AND depdate <> 0 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS d
  FROM {{record_latest_version}} r LEFT JOIN states s ON r.i94addr = s.code
)
SELECT day, state_code, CAST(coalesce(sum("count"), 0) AS BIGINT) AS visitors
FROM days JOIN stays ON a <= day AND (d IS NULL OR (d >= a AND day <= d))
GROUP BY day, state_code
