SELECT CAST(floor(i94bir / 10) * 10 AS INTEGER) AS age_band, visatype,
       CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals
FROM {{clean_arrivals}} GROUP BY 1, 2
