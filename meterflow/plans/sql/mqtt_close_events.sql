-- Messages and exact 'close' last-will messages per arrival minute.
SELECT date_trunc('minute', timezone('UTC', timestamp)) AS minute, count(*) AS messages,
       count(*) FILTER (WHERE value = 'close') AS closes
FROM mqtt_readings GROUP BY 1
