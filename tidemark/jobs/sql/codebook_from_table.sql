-- One codebook over both versions: trimmed values, the last row of a code wins.
WITH raw AS (SELECT *, row_number() OVER () AS pos FROM icd_dictionary),
t AS (SELECT regexp_replace(icd_code, '^\s+|\s+$', '', 'g') AS code,
             regexp_replace(long_title, '^\s+|\s+$', '', 'g') AS description, pos FROM raw)
SELECT code, arg_max(description, pos) AS description FROM t
WHERE code IS NOT NULL AND description IS NOT NULL GROUP BY code
