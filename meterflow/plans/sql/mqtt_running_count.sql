-- Every MQTT message.
SELECT count(*) AS total FROM mqtt_readings
