WITH v AS (SELECT arrdate AS x FROM arrivals UNION SELECT depdate FROM arrivals)
SELECT x AS day_count,
       CASE WHEN x IS NOT NULL AND NOT isnan(x) AND x <> 0 AND x >= -715509 AND x < 2936550
            THEN DATE '1960-01-01' + CAST(floor(x) AS INTEGER) END AS day_date
FROM v
