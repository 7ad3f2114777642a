-- Mean score over all metrics per epoch-aligned 5-second window.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
w AS (SELECT (epoch_us(time) // 5000000) * 5000000 AS s, score FROM r WHERE time IS NOT NULL)
SELECT make_timestamp(s) AS start, make_timestamp(s + 5000000) AS "end", avg(score) AS score_avg FROM w GROUP BY s
