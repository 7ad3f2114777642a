-- Readings scoring above 50 as flat points with the time in epoch milliseconds.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
)
SELECT name AS metric, score AS _value, epoch_us(time) // 1000 AS _timestamp, host, rack
FROM r WHERE score > 50
