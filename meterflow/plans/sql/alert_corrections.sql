-- Last mean a running job published for a window against the mean of all its readings.
WITH src AS (SELECT key, value, partition, "offset", timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
j AS (
-- include: refused_readings
),
steps AS (SELECT name, s, b, sum(score) AS total, count(score) AS n FROM j WHERE NOT refused GROUP BY name, s, b),
means AS (
  SELECT name, s, b, sum(total) OVER so_far / nullif(sum(n) OVER so_far, 0) AS mean FROM steps WINDOW so_far AS (PARTITION BY name, s ORDER BY b)
),
published AS (SELECT name, s, arg_max(mean, b) AS published_avg FROM means WHERE mean >= 30 GROUP BY name, s),
final AS (SELECT name, s, avg(score) AS final_avg FROM j GROUP BY name, s)
SELECT f.name, make_timestamp(f.s) AS start, make_timestamp(f.s + 10000000) AS "end",
       CASE WHEN published_avg IS NULL THEN 'add' WHEN final_avg < 30 THEN 'withdraw' ELSE 'change' END AS action, published_avg, final_avg
FROM final AS f LEFT JOIN published AS p ON p.name IS NOT DISTINCT FROM f.name AND p.s = f.s
WHERE (published_avg IS NULL AND final_avg >= 30) OR (published_avg IS NOT NULL AND (final_avg < 30 OR final_avg <> published_avg))
