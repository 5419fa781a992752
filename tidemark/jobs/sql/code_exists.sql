-- Exact membership of each distinct (code, version) in its version's codebook.
WITH d AS (
  SELECT DISTINCT regexp_replace(icd_code, '^\s+|\s+$', '', 'g') AS icd_code, icd_version FROM diagnoses_icd
  WHERE regexp_replace(icd_code, '^\s+|\s+$', '', 'g') <> ''
)
SELECT d.icd_code, CAST(d.icd_version AS INTEGER) AS icd_version, b.code IS NOT NULL AS "exists"
FROM d LEFT JOIN {mimic_codebook_load} b
  ON b.vocabulary = 'diagnosis_' || CAST(d.icd_version AS VARCHAR) AND b.code = d.icd_code
