-- Lookups per vocabulary when every hospital diagnosis event's code is described.
WITH book AS {mimic_codebook_load},
d AS {describe_routed},
l AS (SELECT d.vocabulary, d.description IS NOT NULL AS hit FROM {mimic_hosp_diagnoses} h JOIN d ON d.code = h.code),
s AS (SELECT vocabulary, count(*) AS size FROM book GROUP BY 1),
m AS (SELECT vocabulary, count(*) AS lookups, count(*) FILTER (WHERE hit) AS hits FROM l GROUP BY 1)
SELECT s.vocabulary, s.size, COALESCE(m.lookups, 0) AS lookups, COALESCE(m.hits, 0) AS hits,
       COALESCE(m.lookups, 0) - COALESCE(m.hits, 0) AS misses,
       COALESCE(m.hits / NULLIF(m.lookups, 0), 0.0) AS hit_rate
FROM s LEFT JOIN m USING (vocabulary)
