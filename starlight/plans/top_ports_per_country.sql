WITH g AS (
  SELECT i94res, i94port, CAST(coalesce(sum("count"), 0) AS BIGINT) AS arrivals
  FROM {{clean_arrivals}} WHERE i94res IS NOT NULL AND i94port IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY i94res ORDER BY arrivals DESC, i94port ASC) AS INTEGER) AS rank
  FROM g
)
SELECT CAST(i94res AS INTEGER) AS country_code, rank, i94port AS port, arrivals FROM r WHERE rank <= 3
