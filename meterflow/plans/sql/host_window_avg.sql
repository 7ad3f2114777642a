-- Readings and mean score per host, metric and 10-second window.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
w AS (SELECT host, name, (epoch_us(time) // 10000000) * 10000000 AS s, score FROM r WHERE time IS NOT NULL)
SELECT host, name, make_timestamp(s) AS start, make_timestamp(s + 10000000) AS "end", count(*) AS readings, avg(score) AS score_avg
FROM w GROUP BY host, name, s
