-- Reading payloads decoded the way the jobs decode them: one row per message,
-- fields of the wrong JSON type null, non-objects all null, event time from epoch ms.
-- Expects a relation named src with columns txt (payload text) and whatever it carries.
SELECT
  src.*,
  CASE WHEN json_type(obj, '$.time') IN ('BIGINT', 'UBIGINT') AND json_extract(obj, '$.time')::HUGEINT BETWEEN -62135596800000 AND 253402300799999
       THEN make_timestamp(json_extract(obj, '$.time')::BIGINT * 1000) END AS time,
  CASE WHEN json_type(obj, '$.name') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(obj, '$.name') END AS name,
  CASE WHEN json_type(obj, '$.score') IN ('BIGINT', 'UBIGINT') AND json_extract(obj, '$.score')::HUGEINT BETWEEN -9223372036854775808 AND 9223372036854775807
       THEN json_extract(obj, '$.score')::BIGINT END AS score,
  CASE WHEN json_type(obj, '$.tags') = 'OBJECT' THEN json_extract_string(obj, '$.tags.host') END AS host,
  CASE WHEN json_type(obj, '$.tags') = 'OBJECT' THEN json_extract_string(obj, '$.tags.other') END AS other,
  CASE WHEN json_type(obj, '$.tags') = 'OBJECT' THEN json_extract_string(obj, '$.tags.rack') END AS rack,
  json_type(obj, '$.tags') = 'OBJECT' AS has_tags,
  obj IS NOT NULL AS is_object,
  obj IS NOT NULL AND (
       coalesce(json_type(obj, '$.score') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
    OR coalesce(json_type(obj, '$.time') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
    OR coalesce(json_type(obj, '$.tags') NOT IN ('OBJECT', 'NULL'), false)
  ) AS bad_type
FROM (
  SELECT s.*, CASE WHEN valid AND json_type(j) = 'OBJECT' THEN j END AS obj
  FROM (SELECT s0.*, json_valid(txt) AS valid, CASE WHEN json_valid(txt) THEN txt END AS j FROM src AS s0) AS s
) AS src
