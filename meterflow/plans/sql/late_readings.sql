-- Readings more than 5 s behind the largest event time of all readings before them in broker order.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
seen AS (
  SELECT partition, "offset", time, timezone('UTC', timestamp) AS broker_ts,
         max(epoch_us(time)) OVER (ORDER BY timestamp, partition, "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_us
  FROM r WHERE time IS NOT NULL
)
SELECT partition, "offset", time, broker_ts, (seen_us - epoch_us(time)) // 1000 AS behind_ms
FROM seen WHERE seen_us - epoch_us(time) > 5000000
