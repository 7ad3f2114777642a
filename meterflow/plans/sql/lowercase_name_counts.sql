-- Messages per lower-cased metric name.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
)
SELECT lower(name) AS name, count(*) AS total FROM r GROUP BY 1
