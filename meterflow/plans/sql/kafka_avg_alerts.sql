-- Alerts for 10-second metric windows with a mean of at least 30, with the struct text in UTC.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
w AS (SELECT name, (epoch_us(time) // 10000000) * 10000000 AS s, score FROM r WHERE time IS NOT NULL),
a AS (SELECT name, s, avg(score) AS score_avg FROM w GROUP BY name, s)
SELECT name AS key, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, score_avg,
       '{' || strftime(make_timestamp(s), '%Y-%m-%d %H:%M:%S') || ', ' || strftime(make_timestamp(s + 10000000), '%Y-%m-%d %H:%M:%S')
       || ', ' || coalesce(name, 'null') || ', ' || CAST(score_avg AS VARCHAR) || '}' AS value
FROM a WHERE score_avg >= 30
