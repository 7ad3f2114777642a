-- Occurrences per token over all messages.
WITH m AS (
  SELECT timestamp, value, regexp_replace(value, ',+$', '') AS stripped FROM token_messages
),
t AS (
  SELECT timestamp, value,
         CASE WHEN length(value) > 0 AND length(stripped) = 0 THEN []::VARCHAR[] ELSE string_split(stripped, ',') END AS toks
  FROM m
),
tok AS (
  SELECT timestamp, value, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word FROM t
)
SELECT word, count(*) AS total FROM tok GROUP BY word
