-- Messages per metric name; undecodable messages under the null name.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
)
SELECT name, count(*) AS total FROM r GROUP BY name
