-- Records per device key (4-byte big-endian signed integer) per broker minute.
WITH k AS (
  SELECT CASE WHEN octet_length(key) = 4 THEN CAST(('0x' || hex(key)) AS BIGINT) END AS u, timestamp
  FROM kafka_readings
)
SELECT CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS device_id,
       date_trunc('minute', timezone('UTC', timestamp)) AS minute, count(*) AS messages
FROM k GROUP BY 1, 2
