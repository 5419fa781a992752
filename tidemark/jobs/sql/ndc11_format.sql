-- Distinct product codes in 11-digit 5-4-2 form after numeric normalization.
WITH d AS (SELECT DISTINCT ndc FROM prescriptions WHERE ndc IS NOT NULL),
n AS (
  SELECT ndc, regexp_replace(ndc, '^\s+|\s+$', '', 'g') AS s FROM d
),
m AS (
  SELECT ndc,
         CASE WHEN s IN ('', 'nan', 'NaN', 'None', '<NA>') THEN ''
              WHEN regexp_matches(s, '^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$')
                   AND TRY_CAST(s AS DOUBLE) = floor(TRY_CAST(s AS DOUBLE))
              THEN CAST(CAST(TRY_CAST(s AS DOUBLE) AS DECIMAL(38, 0)) AS VARCHAR)
              ELSE s END AS norm
  FROM n
),
g AS (SELECT ndc, regexp_replace(norm, '[^0-9]', '', 'g') AS digits FROM m),
e AS (SELECT ndc, CASE WHEN length(digits) > 11 THEN substr(digits, 1, 11) ELSE lpad(digits, 11, '0') END AS x FROM g)
SELECT ndc, substr(x, 1, 5) || '-' || substr(x, 6, 4) || '-' || substr(x, 10, 2) AS ndc11 FROM e
