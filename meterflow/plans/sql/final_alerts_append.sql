-- 10-second metric windows with mean >= 30 that end at or before the final watermark (max event time - 5 s).
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
w AS (SELECT name, (epoch_us(time) // 10000000) * 10000000 AS s, score FROM r WHERE time IS NOT NULL),
a AS (SELECT name, s, avg(score) AS score_avg FROM w GROUP BY name, s)
SELECT name, make_timestamp(s) AS start, make_timestamp(s + 10000000) AS "end", score_avg
FROM a WHERE score_avg >= 30 AND s + 10000000 <= (SELECT max(epoch_us(time)) FROM r) - 5000000
