-- Host windows more than three deviations (at least 1) from the host's mean of the past hour.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
w AS (
  SELECT host, name, (epoch_us(time) // 10000000) * 10000000 AS s, avg(score) AS score_avg FROM r
  WHERE time IS NOT NULL AND host IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2, 3
),
b AS (
  SELECT *, avg(score_avg) OVER past AS baseline_avg, greatest(3 * stddev_pop(score_avg) OVER past, 1.0) AS band, count(*) OVER past AS n
  FROM w WHERE score_avg IS NOT NULL
  WINDOW past AS (PARTITION BY host, name ORDER BY s RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
)
SELECT host, name, make_timestamp(s) AS start, make_timestamp(s + 10000000) AS "end", score_avg, baseline_avg, band
FROM b WHERE n >= 10 AND abs(score_avg - baseline_avg) > band
