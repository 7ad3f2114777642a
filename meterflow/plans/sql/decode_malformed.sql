-- Typed readings plus the corrupt flag: non-empty text that is not one JSON object, or a field of the wrong type.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
)
SELECT partition, "offset", time, name, score,
       CASE WHEN has_tags THEN struct_pack(host := host, other := other, rack := rack) END AS tags,
       (txt IS NOT NULL AND txt <> '' AND NOT is_object) OR bad_type AS corrupt
FROM r
