-- Runs of touching window alerts per metric.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
a AS (
-- include: window_incidents
)
SELECT name, make_timestamp(min(s)) AS start, make_timestamp(max(s) + 10000000) AS "end", count(*) AS windows, max(score_avg) AS peak_avg,
       make_timestamp(arg_min(s, (-score_avg, s))) AS peak_start
FROM a GROUP BY name, run
