-- Points delivered to the endpoint: exactly the range points, each once when nothing was retried.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
)
SELECT name AS metric, score AS value, CAST(floor(epoch_us(time) / 1000000) AS BIGINT) AS timestamp,
       CASE WHEN has_tags THEN struct_pack(host := host, other := other, rack := rack) END AS tags
FROM r WHERE score > 1 AND score < 100
