-- Alert records parsed from the struct text form or the JSON form (a query on its own).
WITH a AS (
  SELECT partition, "offset", timestamp, decode(key) AS key, decode(value) AS v FROM alert_records
),
t AS (
  SELECT *,
    regexp_extract(v, '^\s*\{\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*,\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*,\s*(.*?)\s*,\s*([^,{}\s]+)\s*\}\s*$',
                   ['s', 'e', 'n', 'm']) AS x,
    CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
  FROM a
),
p AS (
  SELECT *,
    CASE WHEN x.s <> '' THEN try_strptime(x.s, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN x.e <> '' THEN try_strptime(x.e, '%Y-%m-%d %H:%M:%S') END AS te,
    TRY_CAST(x.m AS DOUBLE) AS tm,
    CASE WHEN json_type(j, '$.start') = 'VARCHAR' THEN try_cast(replace(json_extract_string(j, '$.start'), 'Z', '') AS TIMESTAMP) END AS js,
    CASE WHEN json_type(j, '$.end') = 'VARCHAR' THEN try_cast(replace(json_extract_string(j, '$.end'), 'Z', '') AS TIMESTAMP) END AS je,
    CASE WHEN json_type(j, '$.score_avg') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.score_avg') AS DOUBLE) END AS jm,
    CASE WHEN json_type(j, '$.name') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$.name') END AS jn
  FROM t
),
q AS (
  SELECT *, (ts IS NOT NULL AND te IS NOT NULL AND tm IS NOT NULL) AS text_ok,
            (js IS NOT NULL AND je IS NOT NULL AND jm IS NOT NULL) AS json_ok
  FROM p
)
SELECT partition, "offset", timestamp, key,
  CASE WHEN text_ok THEN ts WHEN json_ok THEN js END AS window_start,
  CASE WHEN text_ok THEN te WHEN json_ok THEN je END AS window_end,
  CASE WHEN text_ok THEN CASE WHEN x.n = 'null' THEN NULL ELSE x.n END WHEN json_ok THEN jn END AS name,
  CASE WHEN text_ok THEN tm WHEN json_ok THEN jm END AS score_avg,
  text_ok OR json_ok AS parsed
FROM q
