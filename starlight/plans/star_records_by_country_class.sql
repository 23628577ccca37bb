SELECT CAST(a.i94res AS INT) AS country_code, c.country_name, a.visatype, count(*) AS records
FROM {{clean_arrivals}} a
LEFT JOIN {{dim_country}} c ON CAST(a.i94res AS INT) = c.country_code
GROUP BY ALL
