-- The same alerts with the alert text as a JSON object (ISO-8601 UTC times with milliseconds).
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
w AS (SELECT name, (epoch_us(time) // 10000000) * 10000000 AS s, score FROM r WHERE time IS NOT NULL),
a AS (SELECT name, s, avg(score) AS score_avg FROM w GROUP BY name, s)
SELECT name AS key, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, score_avg,
       '{"start":"' || strftime(make_timestamp(s), '%Y-%m-%dT%H:%M:%S.000Z') || '","end":"' || strftime(make_timestamp(s + 10000000), '%Y-%m-%dT%H:%M:%S.000Z') || '"'
       || CASE WHEN name IS NULL THEN '' ELSE ',"name":' || to_json(name)::VARCHAR END
       || ',"score_avg":' || CAST(score_avg AS VARCHAR) || '}' AS value
FROM a WHERE score_avg >= 30
