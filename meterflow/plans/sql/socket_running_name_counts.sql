-- Socket lines per decoded metric name, white space around each line ignored.
WITH src AS (SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS txt FROM socket_lines),
r AS (
-- include: decoded_readings
)
SELECT name, count(*) AS total FROM r GROUP BY name
