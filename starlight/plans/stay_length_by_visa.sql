WITH s AS (
  SELECT visatype,
    (CASE WHEN depdate IS NOT NULL AND NOT isnan(depdate) AND depdate <> 0 AND depdate >= -715509 AND depdate < 2936550
          THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END)
    - (CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0 AND arrdate >= -715509 AND arrdate < 2936550
          THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS stay
  FROM {{clean_arrivals}}
)
SELECT visatype, CAST(count(*) AS BIGINT) AS stays, avg(stay) AS mean_stay_days,
       CAST(max(stay) AS INTEGER) AS max_stay_days
FROM s WHERE stay IS NOT NULL AND stay >= 0 GROUP BY visatype
