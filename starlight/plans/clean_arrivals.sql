-- Cleaned arrivals over these tables: the sparse candidates visapost and occup
-- removed, rows with every remaining column missing removed, exact repeats once.
SELECT DISTINCT cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr,
       depdate, i94bir, i94visa, "count", dtadfile, entdepa, entdepd, entdepu, matflag,
       biryear, dtaddto, gender, insnum, airline, admnum, fltno, visatype
FROM arrivals
WHERE (cicid IS NOT NULL AND NOT isnan(cicid)) OR (i94yr IS NOT NULL AND NOT isnan(i94yr))
   OR (i94mon IS NOT NULL AND NOT isnan(i94mon)) OR (i94cit IS NOT NULL AND NOT isnan(i94cit))
   OR (i94res IS NOT NULL AND NOT isnan(i94res)) OR i94port IS NOT NULL
   OR (arrdate IS NOT NULL AND NOT isnan(arrdate)) OR (i94mode IS NOT NULL AND NOT isnan(i94mode))
   OR i94addr IS NOT NULL OR (depdate IS NOT NULL AND NOT isnan(depdate))
   OR (i94bir IS NOT NULL AND NOT isnan(i94bir)) OR (i94visa IS NOT NULL AND NOT isnan(i94visa))
   OR ("count" IS NOT NULL AND NOT isnan("count")) OR dtadfile IS NOT NULL OR entdepa IS NOT NULL
   OR entdepd IS NOT NULL OR entdepu IS NOT NULL OR matflag IS NOT NULL
   OR (biryear IS NOT NULL AND NOT isnan(biryear)) OR dtaddto IS NOT NULL OR gender IS NOT NULL
   OR insnum IS NOT NULL OR airline IS NOT NULL OR (admnum IS NOT NULL AND NOT isnan(admnum))
   OR fltno IS NOT NULL OR visatype IS NOT NULL
