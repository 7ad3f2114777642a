-- MQTT payloads decoded with the fixed reading schema, with arrival time.
WITH src AS (SELECT value, timestamp, value AS txt FROM mqtt_readings),
r AS (
-- include: decoded_readings
)
SELECT timezone('UTC', timestamp) AS timestamp, time, name, score,
       CASE WHEN has_tags THEN struct_pack(host := host, other := other, rack := rack) END AS tags
FROM r
