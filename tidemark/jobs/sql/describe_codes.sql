-- Longest codebook prefix of each distinct ICD-10 diagnosis code; an empty description is a miss.
WITH book AS (SELECT code, description FROM {mimic_codebook_load} b WHERE vocabulary = 'diagnosis_10'),
codes AS (
  SELECT DISTINCT regexp_replace(icd_code, '^\s+|\s+$', '', 'g') AS code FROM diagnoses_icd
  WHERE icd_version = 10 AND regexp_replace(icd_code, '^\s+|\s+$', '', 'g') <> ''
),
pre AS (SELECT code, l, substr(code, 1, l) AS p FROM codes, range(1, 64) r(l) WHERE l <= length(code)),
hit AS (
  SELECT pre.code, arg_max(struct_pack(p := pre.p, d := book.description), pre.l) AS best
  FROM pre JOIN book ON book.code = pre.p GROUP BY pre.code
)
SELECT codes.code,
       CASE WHEN best.d <> '' THEN best.p END AS matched_code,
       CASE WHEN best.d <> '' THEN best.d END AS description
FROM codes LEFT JOIN hit ON hit.code = codes.code
