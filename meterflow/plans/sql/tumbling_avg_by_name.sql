-- Mean score per metric per epoch-aligned 10-second window.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
w AS (SELECT name, (epoch_us(time) // 10000000) * 10000000 AS s, score FROM r WHERE time IS NOT NULL)
SELECT name, make_timestamp(s) AS start, make_timestamp(s + 10000000) AS "end", avg(score) AS score_avg FROM w GROUP BY name, s
