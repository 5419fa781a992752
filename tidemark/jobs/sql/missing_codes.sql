-- Distinct ICD-10 diagnosis codes that are not exact keys of the diagnosis_10 codebook.
SELECT DISTINCT regexp_replace(icd_code, '^\s+|\s+$', '', 'g') AS missing_code FROM diagnoses_icd
WHERE icd_version = 10 AND regexp_replace(icd_code, '^\s+|\s+$', '', 'g') <> ''
  AND regexp_replace(icd_code, '^\s+|\s+$', '', 'g') NOT IN (
    SELECT code FROM {mimic_codebook_load} b WHERE vocabulary = 'diagnosis_10')
