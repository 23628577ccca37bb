SELECT *, CAST(row_number() OVER (ORDER BY city, state, state_code, race) AS BIGINT) AS id
FROM {{clean_demographics}}
