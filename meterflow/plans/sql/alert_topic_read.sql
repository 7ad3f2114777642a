-- Alert records as text.
SELECT decode(key) AS key, decode(value) AS value, partition FROM alert_records
