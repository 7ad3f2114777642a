-- Distinct records the readings table refuses, with the first reason that applies.
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY partition, "offset") AS rn FROM kafka_readings) WHERE rn = 1
),
src AS (SELECT partition, "offset", timestamp, decode(value) AS txt FROM d),
r AS (
-- include: decoded_readings
),
c AS (
  SELECT partition, "offset", timezone('UTC', timestamp) AS broker_ts, txt AS value,
    CASE WHEN txt IS NULL OR txt = '' OR NOT is_object THEN 'not_object'
         WHEN bad_type THEN 'bad_type'
         WHEN name IS NULL OR score IS NULL OR time IS NULL THEN 'missing_field' END AS reason
  FROM r
)
SELECT * FROM c WHERE reason IS NOT NULL
