WITH cities AS (
  SELECT state_code, arg_min(total_population, race) AS total_population,
         arg_min(foreign_born, race) AS foreign_born, arg_min(number_of_veterans, race) AS veterans
  FROM {{clean_demographics}} GROUP BY city, state, state_code
)
SELECT state_code, CAST(count(*) AS BIGINT) AS cities, CAST(sum(total_population) AS BIGINT) AS population,
       CAST(sum(foreign_born) AS BIGINT) AS foreign_born, CAST(sum(veterans) AS BIGINT) AS veterans,
       CASE WHEN sum(total_population) <> 0 THEN sum(foreign_born) / sum(total_population) END AS foreign_born_share
FROM cities GROUP BY state_code
