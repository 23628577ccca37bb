SELECT city, state, state_code, race,
       CAST(row_number() OVER (ORDER BY city ASC NULLS LAST, state ASC NULLS LAST,
                                        state_code ASC NULLS LAST, race ASC NULLS LAST) AS BIGINT) AS id
FROM (SELECT DISTINCT city, state, state_code, race FROM demographics)
