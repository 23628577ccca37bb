-- Code lists of the format-definition text: comments removed, each list from
-- its 'value' line to the first ';' outside quotes, one row per entry.
WITH txt AS (
  SELECT regexp_replace(string_agg(replace(value, chr(13), ''), chr(10) ORDER BY line_no),
                        '(?s)/\*.*?\*/', ' ', 'g') AS t
  FROM label_lines
), lists AS (
  SELECT unnest(regexp_extract_all(t, '(?m)^[ \t]*value[ \t]+\$?[A-Za-z0-9_]+(?:[^;'']|''(?:[^'']|'''')*'')*;')) AS l
  FROM txt
), named AS (
  SELECT lower(regexp_extract(l, 'value[ \t]+\$?([A-Za-z0-9_]+)', 1)) AS format_name,
         regexp_replace(l, '^[ \t]*value[ \t]+\$?[A-Za-z0-9_]+', '') AS body
  FROM lists
), entries AS (
  SELECT format_name,
         unnest(regexp_extract_all(body, '(?:''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*''(?:[^'']|'''')*''')) AS e
  FROM named
), parts AS (
  SELECT format_name,
         regexp_extract(e, '^(?:''((?:[^'']|'''')*)''|([^\s='';]+))\s*=\s*''((?:[^'']|'''')*)''$', ['q', 'b', 'l']) AS p
  FROM entries
)
SELECT format_name,
       regexp_replace(CASE WHEN p.b <> '' THEN p.b ELSE p.q END, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS code,
       trim(replace(p.l, '''''', '''')) AS label
FROM parts
