WITH labels AS ({{label_catalog_extract}}),
ports AS (SELECT DISTINCT code FROM labels WHERE format_name = 'i94prtl'),
states AS (SELECT DISTINCT code FROM labels WHERE format_name = 'i94addrl'),
cit AS (SELECT i94cit AS v, count(*) AS n FROM arrivals WHERE i94cit IS NOT NULL
        AND i94cit NOT IN (SELECT CAST(Code AS DOUBLE) FROM country_codes) GROUP BY 1),
res AS (SELECT i94res AS v, count(*) AS n FROM arrivals WHERE i94res IS NOT NULL
        AND i94res NOT IN (SELECT CAST(Code AS DOUBLE) FROM country_codes) GROUP BY 1),
prt AS (SELECT i94port AS v, count(*) AS n FROM arrivals WHERE i94port IS NOT NULL
        AND i94port NOT IN (SELECT code FROM ports) GROUP BY 1),
adr AS (SELECT i94addr AS v, count(*) AS n FROM arrivals WHERE i94addr IS NOT NULL
        AND i94addr NOT IN (SELECT code FROM states) GROUP BY 1)
SELECT 'i94cit' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS missing_rows, CAST(count(*) AS BIGINT) AS missing_values FROM cit
UNION ALL SELECT 'i94res', coalesce(sum(n), 0), count(*) FROM res
UNION ALL SELECT 'i94port', coalesce(sum(n), 0), count(*) FROM prt
UNION ALL SELECT 'i94addr', coalesce(sum(n), 0), count(*) FROM adr
