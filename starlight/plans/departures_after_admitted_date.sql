WITH s AS (
  SELECT visatype,
    CASE WHEN depdate IS NOT NULL AND NOT isnan(depdate) AND depdate <> 0 AND depdate >= -715509 AND depdate < 2936550
         THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS dep,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until
  FROM {{clean_arrivals}}
)
SELECT visatype, CAST(count(*) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE dep > until) AS BIGINT) AS late
FROM s WHERE dep IS NOT NULL AND until IS NOT NULL GROUP BY visatype
