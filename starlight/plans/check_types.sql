SELECT 'cicid' AS column_name, 'bigint' AS target_type, CAST(count(*) FILTER (WHERE "cicid" IS NOT NULL AND (isnan("cicid") OR isinf("cicid") OR "cicid" <> floor("cicid"))) AS BIGINT) AS misfits FROM arrivals
UNION ALL SELECT 'i94yr' AS column_name, 'bigint' AS target_type, CAST(count(*) FILTER (WHERE "i94yr" IS NOT NULL AND (isnan("i94yr") OR isinf("i94yr") OR "i94yr" <> floor("i94yr"))) AS BIGINT) AS misfits FROM arrivals
UNION ALL SELECT 'i94mon' AS column_name, 'bigint' AS target_type, CAST(count(*) FILTER (WHERE "i94mon" IS NOT NULL AND (isnan("i94mon") OR isinf("i94mon") OR "i94mon" <> floor("i94mon"))) AS BIGINT) AS misfits FROM arrivals
UNION ALL SELECT 'i94cit' AS column_name, 'bigint' AS target_type, CAST(count(*) FILTER (WHERE "i94cit" IS NOT NULL AND (isnan("i94cit") OR isinf("i94cit") OR "i94cit" <> floor("i94cit"))) AS BIGINT) AS misfits FROM arrivals
UNION ALL SELECT 'i94res' AS column_name, 'bigint' AS target_type, CAST(count(*) FILTER (WHERE "i94res" IS NOT NULL AND (isnan("i94res") OR isinf("i94res") OR "i94res" <> floor("i94res"))) AS BIGINT) AS misfits FROM arrivals
UNION ALL SELECT 'arrdate' AS column_name, 'bigint' AS target_type, CAST(count(*) FILTER (WHERE "arrdate" IS NOT NULL AND (isnan("arrdate") OR isinf("arrdate") OR "arrdate" <> floor("arrdate"))) AS BIGINT) AS misfits FROM arrivals
UNION ALL SELECT 'depdate' AS column_name, 'bigint' AS target_type, CAST(count(*) FILTER (WHERE "depdate" IS NOT NULL AND (isnan("depdate") OR isinf("depdate") OR "depdate" <> floor("depdate"))) AS BIGINT) AS misfits FROM arrivals
UNION ALL SELECT 'i94mode' AS column_name, 'bigint' AS target_type, CAST(count(*) FILTER (WHERE "i94mode" IS NOT NULL AND (isnan("i94mode") OR isinf("i94mode") OR "i94mode" <> floor("i94mode"))) AS BIGINT) AS misfits FROM arrivals
UNION ALL SELECT 'i94bir' AS column_name, 'bigint' AS target_type, CAST(count(*) FILTER (WHERE "i94bir" IS NOT NULL AND (isnan("i94bir") OR isinf("i94bir") OR "i94bir" <> floor("i94bir"))) AS BIGINT) AS misfits FROM arrivals
UNION ALL SELECT 'i94visa' AS column_name, 'bigint' AS target_type, CAST(count(*) FILTER (WHERE "i94visa" IS NOT NULL AND (isnan("i94visa") OR isinf("i94visa") OR "i94visa" <> floor("i94visa"))) AS BIGINT) AS misfits FROM arrivals
UNION ALL SELECT 'count' AS column_name, 'bigint' AS target_type, CAST(count(*) FILTER (WHERE "count" IS NOT NULL AND (isnan("count") OR isinf("count") OR "count" <> floor("count"))) AS BIGINT) AS misfits FROM arrivals
UNION ALL SELECT 'biryear' AS column_name, 'bigint' AS target_type, CAST(count(*) FILTER (WHERE "biryear" IS NOT NULL AND (isnan("biryear") OR isinf("biryear") OR "biryear" <> floor("biryear"))) AS BIGINT) AS misfits FROM arrivals
UNION ALL SELECT 'admnum' AS column_name, 'bigint' AS target_type, CAST(count(*) FILTER (WHERE "admnum" IS NOT NULL AND (isnan("admnum") OR isinf("admnum") OR "admnum" <> floor("admnum"))) AS BIGINT) AS misfits FROM arrivals
UNION ALL SELECT 'dtadfile', 'date', CAST(count(*) FILTER (WHERE dtadfile IS NOT NULL AND NOT (regexp_full_match(dtadfile, '[0-9]{8}') AND try_strptime(dtadfile, '%Y%m%d') IS NOT NULL)) AS BIGINT) FROM arrivals
UNION ALL SELECT 'dtaddto', 'date', CAST(count(*) FILTER (WHERE dtaddto IS NOT NULL AND NOT (regexp_full_match(dtaddto, '[0-9]{8}') AND try_strptime(dtaddto, '%m%d%Y') IS NOT NULL)) AS BIGINT) FROM arrivals
