-- Each distinct hospital diagnosis code described in the vocabulary named inside it.
WITH codes AS (SELECT DISTINCT code FROM {mimic_hosp_diagnoses} h),
vocabs AS (SELECT DISTINCT vocabulary FROM {mimic_codebook_load} b),
parsed AS (
  SELECT code,
         regexp_matches(code, '^\s*([A-Za-z]+)\s*//\s*[Ii][Cc][Dd]\s*//\s*(9|10)\s*//\s*(.+?)\s*$') AS comp,
         upper(regexp_extract(code, '^\s*([A-Za-z]+)\s*//\s*[Ii][Cc][Dd]\s*//\s*(9|10)\s*//\s*(.+?)\s*$', 1)) AS prefix,
         regexp_extract(code, '^\s*([A-Za-z]+)\s*//\s*[Ii][Cc][Dd]\s*//\s*(9|10)\s*//\s*(.+?)\s*$', 2) AS version,
         regexp_extract(code, '^\s*([A-Za-z]+)\s*//\s*[Ii][Cc][Dd]\s*//\s*(9|10)\s*//\s*(.+?)\s*$', 3) AS part
  FROM codes
),
routed AS (
  SELECT code,
         CASE WHEN comp AND (CASE prefix WHEN 'DIAGNOSIS' THEN 'diagnosis_' WHEN 'PROCEDURE' THEN 'procedure_' END || version)
                            IN (SELECT vocabulary FROM vocabs)
              THEN (CASE prefix WHEN 'DIAGNOSIS' THEN 'diagnosis_' WHEN 'PROCEDURE' THEN 'procedure_' END || version)
              ELSE 'diagnosis_10' END AS vocabulary,
         regexp_replace(CASE WHEN comp THEN part ELSE code END, '^\s+|\s+$', '', 'g') AS plain
  FROM parsed
),
pre AS (SELECT code, vocabulary, l, substr(plain, 1, l) AS p FROM routed, range(1, 64) r(l) WHERE l <= length(plain)),
hit AS (
  SELECT pre.code, arg_max(b.description, pre.l) AS d
  FROM pre JOIN {mimic_codebook_load} b ON b.vocabulary = pre.vocabulary AND b.code = pre.p GROUP BY pre.code
)
SELECT routed.code, routed.vocabulary, CASE WHEN hit.d <> '' THEN hit.d END AS description
FROM routed LEFT JOIN hit ON hit.code = routed.code
