-- Each record's payload as UTF-8 text.
SELECT partition, "offset", decode(value) AS value FROM kafka_readings
