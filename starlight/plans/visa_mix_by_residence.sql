WITH g AS (
  SELECT i94res, i94visa, CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals FROM {{clean_arrivals}} GROUP BY 1, 2
), cats AS (SELECT * FROM (VALUES (1.0, 'Business'), (2.0, 'Pleasure'), (3.0, 'Student')) v(code, label))
SELECT CAST(g.i94res AS INTEGER) AS country_code, rtrim(cc.Name) AS country_name, cats.label AS visa_category,
       g.arrivals, g.arrivals / sum(g.arrivals) OVER (PARTITION BY g.i94res) AS share_of_country
FROM g LEFT JOIN country_codes cc ON g.i94res = cc.Code LEFT JOIN cats ON g.i94visa = cats.code
