-- Alerts of 10-second metric windows with the number of their incident; expects a relation named r of decoded readings.
SELECT name, s, score_avg, s - 10000000 * row_number() OVER (PARTITION BY name ORDER BY s) AS run
FROM (SELECT name, (epoch_us(time) // 10000000) * 10000000 AS s, avg(score) AS score_avg FROM r WHERE time IS NOT NULL GROUP BY 1, 2)
WHERE score_avg >= 30
