SELECT CAST(i94cit AS INTEGER) AS birth_code, CAST(i94res AS INTEGER) AS residence_code,
       CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals
FROM {{clean_arrivals}}
WHERE i94cit IS NOT NULL AND i94res IS NOT NULL AND i94cit <> i94res
GROUP BY 1, 2
