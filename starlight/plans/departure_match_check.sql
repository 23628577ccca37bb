SELECT (depdate IS NOT NULL AND NOT isnan(depdate)) AS has_departure, matflag, entdepd,
       CAST(count(*) AS BIGINT) AS records
FROM {{clean_arrivals}} GROUP BY 1, 2, 3
