SELECT CAST(a.i94res AS INTEGER) AS country_code, cc.Name AS country_name
FROM (SELECT DISTINCT i94res FROM arrivals) a LEFT JOIN country_codes cc ON a.i94res = cc.Code
