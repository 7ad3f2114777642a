-- Readings above 50 per rack and metric.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
)
SELECT rack, name, count(*) AS total FROM r WHERE score > 50 GROUP BY rack, name
