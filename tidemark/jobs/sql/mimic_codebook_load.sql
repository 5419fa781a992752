-- Codebooks per vocabulary from the versioned dictionary: later duplicate wins, first position orders.
WITH raw AS (SELECT *, row_number() OVER () AS pos FROM icd_dictionary),
t AS (
  SELECT 'diagnosis_' || CAST(icd_version AS VARCHAR) AS vocabulary,
         regexp_replace(icd_code, '^\s+|\s+$', '', 'g') AS code,
         regexp_replace(long_title, '^\s+|\s+$', '', 'g') AS description, pos
  FROM raw
)
SELECT vocabulary, code, arg_max(description, pos) AS description, CAST(min(pos) AS BIGINT) AS ordinal
FROM t WHERE code IS NOT NULL AND code <> '' AND description IS NOT NULL AND vocabulary IS NOT NULL
GROUP BY vocabulary, code
