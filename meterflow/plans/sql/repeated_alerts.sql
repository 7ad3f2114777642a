-- Windows alerted more than once, with the first and last mean by broker time, partition, offset.
WITH p AS (
-- include: parsed_alerts
),
d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY partition, "offset") AS rn FROM p
                 WHERE parsed AND name IS NOT NULL AND window_start IS NOT NULL) WHERE rn = 1
)
SELECT name, window_start, count(*) AS alerts,
       arg_min(score_avg, (timestamp, partition, "offset")) AS first_avg,
       arg_max(score_avg, (timestamp, partition, "offset")) AS last_avg
FROM d GROUP BY name, window_start HAVING count(*) > 1
