-- One value per series and second, in hourly blocks.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
p AS (SELECT name AS metric, host, other, rack, score, time, timestamp, partition, "offset", epoch_us(time) // 1000000 AS sec FROM r WHERE score > 1 AND score < 100 AND time IS NOT NULL),
k AS (
  SELECT *, row_number() OVER (PARTITION BY metric, host, other, rack, sec ORDER BY time DESC, timestamp DESC, partition DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY metric, host, other, rack, sec) AS sent FROM p
)
SELECT metric, host, other, rack, make_timestamp((sec // 3600) * 3600000000) AS hour, list(sec ORDER BY sec) AS timestamps, list(score ORDER BY sec) AS "values",
       CAST(sum(sent) AS BIGINT) AS points
FROM k WHERE rn = 1 GROUP BY metric, host, other, rack, sec // 3600
