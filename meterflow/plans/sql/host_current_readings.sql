-- Latest valid reading per host and metric, and how many there are.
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
)
SELECT host, name, time, score, rack, partition, "offset", readings
FROM (SELECT *, count(*) OVER (PARTITION BY host, name) AS readings,
             row_number() OVER (PARTITION BY host, name ORDER BY time DESC, broker_ts DESC, partition DESC, "offset" DESC) AS rn FROM t)
WHERE rn = 1
