-- Longest runs of consecutive offsets per topic partition, with the readings loaded from them.
WITH t AS (
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY partition, "offset") AS rn FROM kafka_readings) WHERE rn = 1
),
src AS (SELECT key, partition, "offset", timestamp, decode(value) AS txt FROM d),
r AS (
-- include: decoded_readings
),
k AS (SELECT r.*, CASE WHEN octet_length(key) = 4 THEN CAST(('0x' || hex(key)) AS BIGINT) END AS u FROM r)
SELECT partition, "offset", CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS device_id,
       timezone('UTC', timestamp) AS broker_ts, time, name, score, host, rack, other
FROM k
WHERE is_object AND NOT bad_type AND name IS NOT NULL AND score IS NOT NULL AND time IS NOT NULL
),
o AS (SELECT partition, "offset", "offset" - row_number() OVER (PARTITION BY partition ORDER BY "offset") AS run FROM (SELECT DISTINCT partition, "offset" FROM kafka_readings))
SELECT o.partition, min(o."offset") AS first_offset, max(o."offset") AS last_offset, count(t."offset") AS loaded, count(*) - count(t."offset") AS refused,
       min(t.time) AS first_time, max(t.time) AS last_time
FROM o LEFT JOIN t ON t.partition = o.partition AND t."offset" = o."offset" GROUP BY o.partition, o.run
