-- Points per packet of 100 offsets; packets 1 to 4 are refused as often as their number says.
WITH src AS (SELECT DISTINCT partition, "offset", value, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
)
SELECT partition, CAST("offset" // 100 AS BIGINT) AS packet_no, count(*) AS points,
       CASE WHEN "offset" // 100 BETWEEN 1 AND 4 THEN "offset" // 100 ELSE 0 END + 1 AS requests,
       CASE WHEN "offset" // 100 BETWEEN 1 AND 4 THEN "offset" // 100 ELSE 0 END AS refused
FROM r WHERE score > 1 AND score < 100
GROUP BY ALL
