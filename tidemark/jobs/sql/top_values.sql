-- The 30 most frequent codes in the store, nulls as <NA>, with the rows scanned.
WITH c AS (SELECT COALESCE(code, '<NA>') AS value, count(*) AS n FROM {mimic_event_build} m GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, value ASC) AS INTEGER) AS rank, value, n,
       (SELECT sum(n) FROM c) AS rows_scanned
FROM c ORDER BY n DESC, value ASC LIMIT 30
