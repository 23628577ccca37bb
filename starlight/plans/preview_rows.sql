SELECT * FROM arrivals ORDER BY "cicid" ASC NULLS LAST, "i94yr" ASC NULLS LAST, "i94mon" ASC NULLS LAST, "i94cit" ASC NULLS LAST, "i94res" ASC NULLS LAST, "i94port" ASC NULLS LAST, "arrdate" ASC NULLS LAST, "i94mode" ASC NULLS LAST, "i94addr" ASC NULLS LAST, "depdate" ASC NULLS LAST, "i94bir" ASC NULLS LAST, "i94visa" ASC NULLS LAST, "count" ASC NULLS LAST, "dtadfile" ASC NULLS LAST, "visapost" ASC NULLS LAST, "occup" ASC NULLS LAST, "entdepa" ASC NULLS LAST, "entdepd" ASC NULLS LAST, "entdepu" ASC NULLS LAST, "matflag" ASC NULLS LAST, "biryear" ASC NULLS LAST, "dtaddto" ASC NULLS LAST, "gender" ASC NULLS LAST, "insnum" ASC NULLS LAST, "airline" ASC NULLS LAST, "admnum" ASC NULLS LAST, "fltno" ASC NULLS LAST, "visatype" ASC NULLS LAST LIMIT 20
