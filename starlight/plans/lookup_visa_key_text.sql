WITH v AS ({{dim_visa}})
SELECT c.cicid, c.visatype, CAST(v.visa_type_key AS VARCHAR) AS visa_type_key
FROM {{clean_arrivals}} c LEFT JOIN v ON c.visatype = v.visatype
