SELECT visatype, CAST(row_number() OVER (ORDER BY visatype ASC NULLS LAST) AS BIGINT) AS visa_type_key
FROM (SELECT DISTINCT visatype FROM {{clean_arrivals}})
