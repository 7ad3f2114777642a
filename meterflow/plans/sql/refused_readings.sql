-- Timed readings with their one-minute batch, its watermark and whether it refuses them; expects a relation named r of decoded readings.
SELECT t.*, wm, coalesce(s + 10000000 <= wm, false) AS refused
FROM (SELECT *, (epoch_us(timestamp) // 60000000) * 60000000 AS b, (epoch_us(time) // 10000000) * 10000000 AS s FROM r) AS t
JOIN (
  SELECT b AS batch, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 5000000 AS wm
  FROM (SELECT (epoch_us(timestamp) // 60000000) * 60000000 AS b, max(epoch_us(time)) AS m FROM r GROUP BY 1)
) AS marks ON batch = b
WHERE time IS NOT NULL
