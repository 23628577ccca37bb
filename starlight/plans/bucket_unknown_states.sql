WITH states AS (SELECT DISTINCT code FROM ({{label_catalog_extract}}) WHERE format_name = 'i94addrl'),
g AS (SELECT i94addr, CAST(count(*) AS BIGINT) AS records FROM arrivals GROUP BY i94addr)
SELECT g.i94addr,
       CASE WHEN g.i94addr IS NULL THEN NULL WHEN s.code IS NOT NULL THEN g.i94addr ELSE '99' END AS state_code,
       g.records
FROM g LEFT JOIN states s ON g.i94addr = s.code
