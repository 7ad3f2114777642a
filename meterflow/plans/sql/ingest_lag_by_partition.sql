-- Broker-time lag behind event time per topic partition and broker minute.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
l AS (SELECT partition, date_trunc('minute', timezone('UTC', timestamp)) AS minute, time,
             epoch_us(timestamp) // 1000 - epoch_us(time) // 1000 AS lag FROM r)
SELECT partition, minute, count(*) AS messages, count(time) AS timed, avg(lag) AS avg_lag_ms, max(lag) AS max_lag_ms
FROM l GROUP BY partition, minute
