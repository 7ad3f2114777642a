-- Readings per metric name within each 5-second arrival batch: one row per JSON object (array
-- elements included), one null-name row per other non-blank line; batches whose objects never
-- have a name field yield nothing.
WITH l AS (
  SELECT (epoch_us(timestamp) // 5000000) * 5000000 AS b,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS v
  FROM socket_lines
),
k AS (
  SELECT b, v, CASE WHEN json_valid(v) THEN json_type(v) END AS kind FROM l WHERE length(v) > 0
),
objs AS (
  SELECT b, v AS o FROM k WHERE kind = 'OBJECT'
  UNION ALL
  SELECT b, e AS o FROM (SELECT b, unnest(json_extract(v, '$[*]')) AS e FROM k WHERE kind = 'ARRAY') WHERE json_type(e) = 'OBJECT'
),
rows_ AS (
  SELECT b, CASE WHEN json_type(o, '$.name') NOT IN ('NULL') THEN json_extract_string(o, '$.name') END AS name,
         list_contains(json_keys(o), 'name') AS has_name
  FROM objs
  UNION ALL
  SELECT b, NULL AS name, false AS has_name FROM k WHERE kind IS NULL OR kind NOT IN ('OBJECT', 'ARRAY')
),
named AS (SELECT b FROM rows_ GROUP BY b HAVING bool_or(has_name))
SELECT make_timestamp(b) AS batch_start, name, count(*) AS total
FROM rows_ WHERE b IN (SELECT b FROM named) GROUP BY b, name
