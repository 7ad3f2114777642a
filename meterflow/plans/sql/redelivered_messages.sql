-- Readings with a decodable event time delivered more than once (same key and value bytes).
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
g AS (
  SELECT key, value, count(*) AS copies, count(DISTINCT (partition, "offset")) AS offsets
  FROM r WHERE time IS NOT NULL GROUP BY key, value HAVING count(*) > 1
),
k AS (SELECT g.*, CASE WHEN octet_length(key) = 4 THEN CAST(('0x' || hex(key)) AS BIGINT) END AS u FROM g)
SELECT CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS device_id,
       decode(value) AS value, copies, offsets
FROM k
