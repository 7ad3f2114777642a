-- Readings refused by the watermark of their one-minute batch.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
j AS (
-- include: refused_readings
)
SELECT make_timestamp(b) AS batch_start, make_timestamp(wm) AS watermark, partition, "offset", name, time, score FROM j WHERE refused
