-- Alert records parsed back into window bounds, name and mean.
WITH p AS (
-- include: parsed_alerts
)
SELECT partition, "offset", key, window_start, window_end, name, score_avg, parsed FROM p
