-- Parsed alert records, distinct windows and highest mean per metric name.
WITH p AS (
-- include: parsed_alerts
)
SELECT name, count(*) AS records, count(DISTINCT window_start) AS windows, max(score_avg) AS max_avg
FROM p WHERE parsed GROUP BY name
