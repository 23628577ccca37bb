WITH labels AS ({{label_catalog_extract}}),
num AS (SELECT format_name, TRY_CAST(code AS DOUBLE) AS code, label FROM labels
        WHERE format_name IN ('i94model', 'i94cntyl')),
txt AS (SELECT format_name, code, label FROM labels WHERE format_name IN ('i94prtl', 'i94addrl')),
visa AS (SELECT * FROM (VALUES (1.0, 'Business'), (2.0, 'Pleasure'), (3.0, 'Student')) v(code, label))
SELECT a.cicid, m.label AS mode_label, v.label AS visa_label, p.label AS port_label, s.label AS state_label,
       b.label AS birth_country, r.label AS residence_country
FROM arrivals a
LEFT JOIN (SELECT * FROM num WHERE format_name = 'i94model') m ON a.i94mode = m.code
LEFT JOIN visa v ON a.i94visa = v.code
LEFT JOIN (SELECT * FROM txt WHERE format_name = 'i94prtl') p ON a.i94port = p.code
LEFT JOIN (SELECT * FROM txt WHERE format_name = 'i94addrl') s ON a.i94addr = s.code
LEFT JOIN (SELECT * FROM num WHERE format_name = 'i94cntyl') b ON a.i94cit = b.code
LEFT JOIN (SELECT * FROM num WHERE format_name = 'i94cntyl') r ON a.i94res = r.code
