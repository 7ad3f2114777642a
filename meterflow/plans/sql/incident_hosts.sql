-- Hosts of each alert incident by the sum of score - 30 over their readings in it.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
a AS (
-- include: window_incidents
),
i AS (SELECT name, min(s) AS s0, max(s) + 10000000 AS s1 FROM a GROUP BY name, run),
h AS (
  SELECT i.name, i.s0, r.host, count(*) AS readings, CAST(sum(r.score - 30) AS BIGINT) AS excess
  FROM i JOIN r ON r.name IS NOT DISTINCT FROM i.name AND epoch_us(r.time) >= i.s0 AND epoch_us(r.time) < i.s1
  WHERE r.score IS NOT NULL GROUP BY i.name, i.s0, r.host
)
SELECT name, make_timestamp(s0) AS start, host, CAST(rank() OVER (PARTITION BY name, s0 ORDER BY excess DESC) AS INTEGER) AS rank, readings, excess
FROM h WHERE excess > 0
