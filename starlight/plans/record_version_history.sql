-- One row per record id and filing text: the smallest of its rows, with its validity and changes.
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cicid, dtadfile
      ORDER BY "i94yr" ASC NULLS LAST, "i94mon" ASC NULLS LAST, "i94cit" ASC NULLS LAST, "i94res" ASC NULLS LAST, "i94port" ASC NULLS LAST, "arrdate" ASC NULLS LAST, "i94mode" ASC NULLS LAST, "i94addr" ASC NULLS LAST, "depdate" ASC NULLS LAST, "i94bir" ASC NULLS LAST, "i94visa" ASC NULLS LAST, "count" ASC NULLS LAST, "visapost" ASC NULLS LAST, "occup" ASC NULLS LAST, "entdepa" ASC NULLS LAST, "entdepd" ASC NULLS LAST, "entdepu" ASC NULLS LAST, "matflag" ASC NULLS LAST, "biryear" ASC NULLS LAST, "dtaddto" ASC NULLS LAST, "gender" ASC NULLS LAST, "insnum" ASC NULLS LAST, "airline" ASC NULLS LAST, "admnum" ASC NULLS LAST, "fltno" ASC NULLS LAST, "visatype" ASC NULLS LAST) AS rn
    FROM arrivals WHERE cicid IS NOT NULL
  ) WHERE rn = 1
), dated AS (
  SELECT *, CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS filed
  FROM kept
)
SELECT * EXCLUDE (filed, changed),
       CASE WHEN version > 1 THEN list_filter(changed, lambda x: x IS NOT NULL) END AS changed_columns
FROM (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, filed AS valid_from, lead(filed) OVER w AS valid_to,
       lead(cicid) OVER w IS NULL AS is_current,
       [CASE WHEN "i94yr" IS DISTINCT FROM lag("i94yr") OVER w THEN 'i94yr' END,
         CASE WHEN "i94mon" IS DISTINCT FROM lag("i94mon") OVER w THEN 'i94mon' END,
         CASE WHEN "i94cit" IS DISTINCT FROM lag("i94cit") OVER w THEN 'i94cit' END,
         CASE WHEN "i94res" IS DISTINCT FROM lag("i94res") OVER w THEN 'i94res' END,
         CASE WHEN "i94port" IS DISTINCT FROM lag("i94port") OVER w THEN 'i94port' END,
         CASE WHEN "arrdate" IS DISTINCT FROM lag("arrdate") OVER w THEN 'arrdate' END,
         CASE WHEN "i94mode" IS DISTINCT FROM lag("i94mode") OVER w THEN 'i94mode' END,
         CASE WHEN "i94addr" IS DISTINCT FROM lag("i94addr") OVER w THEN 'i94addr' END,
         CASE WHEN "depdate" IS DISTINCT FROM lag("depdate") OVER w THEN 'depdate' END,
         CASE WHEN "i94bir" IS DISTINCT FROM lag("i94bir") OVER w THEN 'i94bir' END,
         CASE WHEN "i94visa" IS DISTINCT FROM lag("i94visa") OVER w THEN 'i94visa' END,
         CASE WHEN "count" IS DISTINCT FROM lag("count") OVER w THEN 'count' END,
         CASE WHEN "visapost" IS DISTINCT FROM lag("visapost") OVER w THEN 'visapost' END,
         CASE WHEN "occup" IS DISTINCT FROM lag("occup") OVER w THEN 'occup' END,
         CASE WHEN "entdepa" IS DISTINCT FROM lag("entdepa") OVER w THEN 'entdepa' END,
         CASE WHEN "entdepd" IS DISTINCT FROM lag("entdepd") OVER w THEN 'entdepd' END,
         CASE WHEN "entdepu" IS DISTINCT FROM lag("entdepu") OVER w THEN 'entdepu' END,
         CASE WHEN "matflag" IS DISTINCT FROM lag("matflag") OVER w THEN 'matflag' END,
         CASE WHEN "biryear" IS DISTINCT FROM lag("biryear") OVER w THEN 'biryear' END,
         CASE WHEN "dtaddto" IS DISTINCT FROM lag("dtaddto") OVER w THEN 'dtaddto' END,
         CASE WHEN "gender" IS DISTINCT FROM lag("gender") OVER w THEN 'gender' END,
         CASE WHEN "insnum" IS DISTINCT FROM lag("insnum") OVER w THEN 'insnum' END,
         CASE WHEN "airline" IS DISTINCT FROM lag("airline") OVER w THEN 'airline' END,
         CASE WHEN "admnum" IS DISTINCT FROM lag("admnum") OVER w THEN 'admnum' END,
         CASE WHEN "fltno" IS DISTINCT FROM lag("fltno") OVER w THEN 'fltno' END,
         CASE WHEN "visatype" IS DISTINCT FROM lag("visatype") OVER w THEN 'visatype' END] AS changed
  FROM dated WINDOW w AS (PARTITION BY cicid ORDER BY dtadfile ASC NULLS FIRST)
)
