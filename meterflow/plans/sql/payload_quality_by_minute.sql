-- Records per broker minute by load outcome: valid, or the first refusal reason that applies.
WITH src AS (SELECT timestamp, decode(value) AS txt FROM kafka_readings),
r AS (
-- include: decoded_readings
),
c AS (
  SELECT date_trunc('minute', timezone('UTC', timestamp)) AS minute,
    CASE WHEN txt IS NULL OR txt = '' OR NOT is_object THEN 'not_object'
         WHEN bad_type THEN 'bad_type'
         WHEN name IS NULL OR score IS NULL OR time IS NULL THEN 'missing_field' END AS reason
  FROM r
)
SELECT minute, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'not_object') AS not_object,
       count(*) FILTER (WHERE reason = 'bad_type') AS bad_type,
       count(*) FILTER (WHERE reason = 'missing_field') AS missing_field
FROM c GROUP BY minute
