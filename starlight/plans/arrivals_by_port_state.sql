WITH states AS (SELECT DISTINCT code FROM ({{label_catalog_extract}}) WHERE format_name = 'i94addrl'),
c AS (
  SELECT c.i94port, c."count",
         CASE WHEN c.i94addr IS NULL THEN NULL WHEN s.code IS NOT NULL THEN c.i94addr ELSE '99' END AS state_code
  FROM {{clean_arrivals}} c LEFT JOIN states s ON c.i94addr = s.code
)
SELECT i94port AS port, state_code, CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals FROM c GROUP BY 1, 2
