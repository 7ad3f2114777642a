-- Typed readings of the readings topic, one row per record.
WITH src AS (SELECT partition, "offset", decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
)
SELECT partition, "offset", time, name, score,
       CASE WHEN has_tags THEN struct_pack(host := host, other := other, rack := rack) END AS tags
FROM r
