-- First ten diagnosis_10 entries in load order whose code or description contains 'kidney'.
SELECT CAST(row_number() OVER (ORDER BY ordinal, code) AS INTEGER) AS rank, code, description FROM (
  SELECT * FROM {mimic_codebook_load} b
  WHERE vocabulary = 'diagnosis_10' AND (contains(lower(code), 'kidney') OR contains(lower(description), 'kidney'))
  ORDER BY ordinal, code LIMIT 10
)
