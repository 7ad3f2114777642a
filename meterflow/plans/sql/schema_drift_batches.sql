-- Per 10-second arrival batch: messages, JSON objects (array elements included), their sorted
-- distinct top-level keys, payloads that are neither object nor array, and objects whose score
-- is written with a fraction or exponent.
WITH m AS (
  SELECT (epoch_us(timestamp) // 10000000) * 10000000 AS b, value AS v,
         CASE WHEN json_valid(value) THEN json_type(value) END AS kind
  FROM mqtt_readings
),
objs AS (
  SELECT b, v AS o FROM m WHERE kind = 'OBJECT'
  UNION ALL
  SELECT b, e AS o FROM (SELECT b, unnest(json_extract(v, '$[*]')) AS e FROM m WHERE kind = 'ARRAY') WHERE json_type(e) = 'OBJECT'
),
per_obj AS (
  SELECT b, count(*) AS objects, count(*) FILTER (WHERE json_type(o, '$.score') = 'DOUBLE') AS decimal_scores,
         list_sort(list_distinct(flatten(list(json_keys(o))))) AS fields
  FROM objs GROUP BY b
),
per_msg AS (
  SELECT b, count(*) AS messages, count(*) FILTER (WHERE kind IS NULL OR kind NOT IN ('OBJECT', 'ARRAY')) AS non_json
  FROM m GROUP BY b
)
SELECT make_timestamp(per_msg.b) AS batch_start, messages, coalesce(objects, 0) AS objects,
       coalesce(fields, []::VARCHAR[]) AS fields, non_json, coalesce(decimal_scores, 0) AS decimal_scores
FROM per_msg LEFT JOIN per_obj USING (b)
