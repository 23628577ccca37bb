WITH v AS (
  SELECT visatype, CAST(row_number() OVER (ORDER BY visatype ASC NULLS LAST) AS BIGINT) AS visa_type_key
  FROM (SELECT DISTINCT visatype FROM arrivals)
)
SELECT a.cicid, v.visa_type_key FROM arrivals a LEFT JOIN v ON a.visatype = v.visatype
