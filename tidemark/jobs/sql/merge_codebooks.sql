-- diagnosis_9 merged with diagnosis_10, the second winning on shared codes.
WITH a AS (SELECT code, description FROM {mimic_codebook_load} x WHERE vocabulary = 'diagnosis_9'),
b AS (SELECT code, description FROM {mimic_codebook_load} y WHERE vocabulary = 'diagnosis_10')
SELECT COALESCE(b.code, a.code) AS code, CASE WHEN b.code IS NOT NULL THEN b.description ELSE a.description END AS description
FROM a FULL OUTER JOIN b ON a.code = b.code
