WITH r AS (
  SELECT CAST(i94yr AS INTEGER) AS i94yr, CAST(i94mon AS INTEGER) AS i94mon, unnest([
    {'c': 'cicid', 'v': CASE WHEN NOT isnan("cicid") THEN CAST("cicid" AS VARCHAR) END},
    {'c': 'i94cit', 'v': CASE WHEN NOT isnan("i94cit") THEN CAST("i94cit" AS VARCHAR) END},
    {'c': 'i94res', 'v': CASE WHEN NOT isnan("i94res") THEN CAST("i94res" AS VARCHAR) END},
    {'c': 'i94port', 'v': "i94port"},
    {'c': 'arrdate', 'v': CASE WHEN NOT isnan("arrdate") THEN CAST("arrdate" AS VARCHAR) END},
    {'c': 'i94mode', 'v': CASE WHEN NOT isnan("i94mode") THEN CAST("i94mode" AS VARCHAR) END},
    {'c': 'i94addr', 'v': "i94addr"},
    {'c': 'depdate', 'v': CASE WHEN NOT isnan("depdate") THEN CAST("depdate" AS VARCHAR) END},
    {'c': 'i94bir', 'v': CASE WHEN NOT isnan("i94bir") THEN CAST("i94bir" AS VARCHAR) END},
    {'c': 'i94visa', 'v': CASE WHEN NOT isnan("i94visa") THEN CAST("i94visa" AS VARCHAR) END},
    {'c': 'count', 'v': CASE WHEN NOT isnan("count") THEN CAST("count" AS VARCHAR) END},
    {'c': 'dtadfile', 'v': "dtadfile"},
    {'c': 'visapost', 'v': "visapost"},
    {'c': 'occup', 'v': "occup"},
    {'c': 'entdepa', 'v': "entdepa"},
    {'c': 'entdepd', 'v': "entdepd"},
    {'c': 'entdepu', 'v': "entdepu"},
    {'c': 'matflag', 'v': "matflag"},
    {'c': 'biryear', 'v': CASE WHEN NOT isnan("biryear") THEN CAST("biryear" AS VARCHAR) END},
    {'c': 'dtaddto', 'v': "dtaddto"},
    {'c': 'gender', 'v': "gender"},
    {'c': 'insnum', 'v': "insnum"},
    {'c': 'airline', 'v': "airline"},
    {'c': 'admnum', 'v': CASE WHEN NOT isnan("admnum") THEN CAST("admnum" AS VARCHAR) END},
    {'c': 'fltno', 'v': "fltno"},
    {'c': 'visatype', 'v': "visatype"}]) AS u
  FROM arrivals
  WHERE NOT isnan(i94yr) AND NOT isinf(i94yr) AND i94yr = floor(i94yr) AND i94mon = floor(i94mon) AND i94mon BETWEEN 1 AND 12
), f AS (
  SELECT i94yr, i94mon, count(*) / 26 AS n, row_number() OVER (ORDER BY i94yr, i94mon) AS i FROM r GROUP BY i94yr, i94mon
), s AS (
  SELECT f.i, u.c AS c, u.v AS v, count(*) / any_value(f.n) AS share FROM r JOIN f USING (i94yr, i94mon) GROUP BY ALL
), d AS (
  SELECT coalesce(a.i, b.i + 1) AS i, coalesce(a.c, b.c) AS c, coalesce(a.v, b.v) AS v,
         coalesce(a.share, 0) AS own, coalesce(b.share, 0) AS before
  FROM s a FULL JOIN s b ON a.i = b.i + 1 AND a.c = b.c AND a.v IS NOT DISTINCT FROM b.v
)
SELECT f.i94yr, f.i94mon, c AS column_name, coalesce(sum(own) FILTER (WHERE v IS NULL), 0) AS missing_share,
       coalesce(sum(own) FILTER (WHERE v IS NULL), 0) > 0.5 AS sparse,
       CASE WHEN f.i > 1 THEN coalesce(sum(before) FILTER (WHERE v IS NULL), 0) END AS previous_missing_share,
       CASE WHEN f.i > 1 THEN sum(abs(own - before)) / 2 END AS value_shift
FROM d JOIN f USING (i) GROUP BY f.i, f.i94yr, f.i94mon, c
