WITH v AS ({{dim_visa}})
SELECT c.cicid AS record_id, c.i94yr, c.i94mon, c.i94cit, c.i94res AS country_residence_code,
       c.i94port,
       CASE WHEN c.arrdate IS NOT NULL AND NOT isnan(c.arrdate) AND c.arrdate <> 0
             AND c.arrdate >= -715509 AND c.arrdate < 2936550
            THEN DATE '1960-01-01' + CAST(floor(c.arrdate) AS INTEGER) END AS arrdate,
       c.i94mode, c.i94addr AS state_code, c.depdate, c.i94bir, c.i94visa, c."count", c.dtadfile,
       c.entdepa, c.entdepd, c.entdepu, c.matflag, c.biryear, c.dtaddto, c.gender, c.insnum,
       c.airline, c.admnum, c.fltno, v.visa_type_key
FROM {{clean_arrivals}} c LEFT JOIN v ON c.visatype = v.visatype
