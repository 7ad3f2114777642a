-- MQTT readings above 50 with the host tag.
WITH src AS (SELECT value, timestamp, value AS txt FROM mqtt_readings),
r AS (
-- include: decoded_readings
)
SELECT name AS metric, score AS _value, epoch_us(time) // 1000 AS _timestamp, host AS tags_host FROM r WHERE score > 50
