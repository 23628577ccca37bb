WITH d AS (
  SELECT CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0
               AND arrdate >= -715509 AND arrdate < 2936550
              THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS d, "count"
  FROM {{clean_arrivals}}
)
SELECT CAST(isoyear(d) AS INTEGER) AS week_year, CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals
FROM d WHERE d IS NOT NULL GROUP BY 1, 2
