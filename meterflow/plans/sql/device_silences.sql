-- Gaps of more than five minutes between a device's records, and up to the latest record of all.
WITH k AS (
  SELECT CASE WHEN octet_length(key) = 4 THEN CAST(('0x' || hex(key)) AS BIGINT) END AS u, epoch_us(timestamp) AS t FROM kafka_readings
),
g AS (SELECT u, t, lead(t) OVER (PARTITION BY u ORDER BY t) AS n, (SELECT max(t) FROM k) AS latest FROM k WHERE u IS NOT NULL)
SELECT CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS device_id, make_timestamp(t) AS silent_from,
       CASE WHEN n IS NOT NULL THEN make_timestamp(n) END AS silent_until, (coalesce(n, latest) - t) // 1000 AS silent_ms
FROM g WHERE coalesce(n, latest) - t > 300000000
