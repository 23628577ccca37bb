WITH g AS (
  SELECT i94res, i94mon, CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals FROM {{clean_arrivals}} GROUP BY 1, 2
)
SELECT CAST(g.i94res AS INTEGER) AS country_code, CAST(g.i94mon AS INTEGER) AS month,
       rtrim(cc.Name) AS country_name, g.arrivals
FROM g LEFT JOIN country_codes cc ON g.i94res = cc.Code
