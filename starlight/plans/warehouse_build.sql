SELECT table_name, row_count, row_count > 0 AS passed FROM {{arrivals_star_load}}
UNION ALL SELECT 'demographics', CAST(count(*) AS BIGINT), count(*) > 0 FROM {{clean_demographics}}
