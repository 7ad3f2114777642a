-- Readings per metric name with event time at or after epoch millisecond 1465376157017.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
)
SELECT name, count(*) AS total FROM r WHERE time >= make_timestamp(1465376157017 * 1000) GROUP BY name
