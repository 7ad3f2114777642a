-- MQTT messages as received.
SELECT value, timezone('UTC', timestamp) AS timestamp FROM mqtt_readings
