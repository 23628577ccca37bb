SELECT column_name, missing_count, row_count,
       CASE WHEN row_count > 0 THEN missing_count / row_count END AS missing_ratio
FROM (
SELECT 'cicid' AS column_name, CAST(count(*) FILTER (WHERE ("cicid" IS NULL OR isnan("cicid"))) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'i94yr' AS column_name, CAST(count(*) FILTER (WHERE ("i94yr" IS NULL OR isnan("i94yr"))) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'i94mon' AS column_name, CAST(count(*) FILTER (WHERE ("i94mon" IS NULL OR isnan("i94mon"))) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'i94cit' AS column_name, CAST(count(*) FILTER (WHERE ("i94cit" IS NULL OR isnan("i94cit"))) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'i94res' AS column_name, CAST(count(*) FILTER (WHERE ("i94res" IS NULL OR isnan("i94res"))) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'i94port' AS column_name, CAST(count(*) FILTER (WHERE "i94port" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'arrdate' AS column_name, CAST(count(*) FILTER (WHERE ("arrdate" IS NULL OR isnan("arrdate"))) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'i94mode' AS column_name, CAST(count(*) FILTER (WHERE ("i94mode" IS NULL OR isnan("i94mode"))) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'i94addr' AS column_name, CAST(count(*) FILTER (WHERE "i94addr" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'depdate' AS column_name, CAST(count(*) FILTER (WHERE ("depdate" IS NULL OR isnan("depdate"))) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'i94bir' AS column_name, CAST(count(*) FILTER (WHERE ("i94bir" IS NULL OR isnan("i94bir"))) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'i94visa' AS column_name, CAST(count(*) FILTER (WHERE ("i94visa" IS NULL OR isnan("i94visa"))) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'count' AS column_name, CAST(count(*) FILTER (WHERE ("count" IS NULL OR isnan("count"))) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'dtadfile' AS column_name, CAST(count(*) FILTER (WHERE "dtadfile" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'visapost' AS column_name, CAST(count(*) FILTER (WHERE "visapost" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'occup' AS column_name, CAST(count(*) FILTER (WHERE "occup" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'entdepa' AS column_name, CAST(count(*) FILTER (WHERE "entdepa" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'entdepd' AS column_name, CAST(count(*) FILTER (WHERE "entdepd" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'entdepu' AS column_name, CAST(count(*) FILTER (WHERE "entdepu" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'matflag' AS column_name, CAST(count(*) FILTER (WHERE "matflag" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'biryear' AS column_name, CAST(count(*) FILTER (WHERE ("biryear" IS NULL OR isnan("biryear"))) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'dtaddto' AS column_name, CAST(count(*) FILTER (WHERE "dtaddto" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'gender' AS column_name, CAST(count(*) FILTER (WHERE "gender" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'insnum' AS column_name, CAST(count(*) FILTER (WHERE "insnum" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'airline' AS column_name, CAST(count(*) FILTER (WHERE "airline" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'admnum' AS column_name, CAST(count(*) FILTER (WHERE ("admnum" IS NULL OR isnan("admnum"))) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'fltno' AS column_name, CAST(count(*) FILTER (WHERE "fltno" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
UNION ALL SELECT 'visatype' AS column_name, CAST(count(*) FILTER (WHERE "visatype" IS NULL) AS BIGINT) AS missing_count, CAST(count(*) AS BIGINT) AS row_count FROM arrivals
)
