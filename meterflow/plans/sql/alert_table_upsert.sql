-- Latest alert per metric and window: latest broker time, then higher partition, then higher offset.
WITH p AS (
-- include: parsed_alerts
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name, window_start ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM p WHERE parsed AND name IS NOT NULL AND window_start IS NOT NULL
)
SELECT name, window_start, window_end, score_avg, partition, "offset" FROM ranked WHERE rn = 1
