-- Sliding 10-second windows in which a metric name was seen at least twice.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
b AS (SELECT name, (epoch_us(time) // 5000000) * 5000000 AS s FROM r WHERE time IS NOT NULL),
w AS (SELECT name, s FROM b UNION ALL SELECT name, s - 5000000 FROM b)
SELECT name, make_timestamp(s) AS start, make_timestamp(s + 10000000) AS "end", count(name) AS c_count
FROM w GROUP BY name, s HAVING count(name) >= 2
