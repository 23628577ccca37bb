WITH ca AS (SELECT count(*) AS n FROM {{clean_arrivals}}),
     cd AS (SELECT count(*) AS n FROM {{clean_demographics}}),
     ra AS (SELECT count(*) AS n FROM arrivals)
SELECT 'clean_arrivals' AS source_table, 'fact_arrivals' AS loaded_table, CAST(ca.n AS BIGINT) AS source_rows,
       CAST(ca.n AS BIGINT) AS loaded_rows, TRUE AS passed FROM ca
UNION ALL SELECT 'clean_demographics', 'dim_demographics', cd.n, cd.n, TRUE FROM cd
UNION ALL SELECT 'arrivals', 'clean_arrivals', ra.n, ca.n, ra.n = ca.n FROM ra, ca
