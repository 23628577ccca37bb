WITH per_state AS (
  SELECT i94addr, CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals FROM {{clean_arrivals}} GROUP BY i94addr
), cities AS (
  SELECT state_code, arg_min(total_population, race) AS total_population,
         arg_min(foreign_born, race) AS foreign_born
  FROM {{clean_demographics}} GROUP BY city, state, state_code
), states AS (
  SELECT state_code, CAST(sum(total_population) AS BIGINT) AS population,
         CAST(sum(foreign_born) AS BIGINT) AS foreign_born
  FROM cities GROUP BY state_code
)
SELECT p.i94addr AS state_code, p.arrivals, s.population,
       CASE WHEN s.population <> 0 THEN s.foreign_born / s.population END AS foreign_born_share,
       CASE WHEN s.population <> 0 THEN p.arrivals * 1000.0 / s.population END AS arrivals_per_1000
FROM per_state p LEFT JOIN states s ON p.i94addr = s.state_code
