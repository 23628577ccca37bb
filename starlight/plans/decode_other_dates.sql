SELECT cicid,
       CASE WHEN depdate IS NOT NULL AND NOT isnan(depdate) AND depdate <> 0 AND depdate >= -715509 AND depdate < 2936550
            THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departure,
       CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS filed,
       CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until
FROM arrivals
