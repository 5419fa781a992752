-- The 30 most frequent two-segment code prefixes in the store, nulls as <NA>.
WITH p AS (
  SELECT CASE WHEN code IS NULL THEN '<NA>'
              WHEN len(string_split(code, '//')) <= 2 THEN code
              ELSE array_to_string(string_split(code, '//')[1:2], '//') END AS value
  FROM {mimic_event_build} m
),
c AS (SELECT value, count(*) AS n FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, value ASC) AS INTEGER) AS rank, value, n,
       (SELECT sum(n) FROM c) AS rows_scanned
FROM c ORDER BY n DESC, value ASC LIMIT 30
