-- Every message as received, with its arrival hour.
SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour, timezone('UTC', timestamp) AS timestamp, value FROM mqtt_readings
