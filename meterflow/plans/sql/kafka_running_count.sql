-- Every record read from the readings topic.
SELECT count(*) AS total FROM kafka_readings
