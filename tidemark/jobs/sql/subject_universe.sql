-- Distinct AHS subject ids over abstracts and ECGs, doubles read as whole numbers.
SELECT DISTINCT CAST(PATID AS BIGINT) AS PATID FROM (
  SELECT PATID FROM dad WHERE PATID IS NOT NULL AND PATID = floor(PATID)
  UNION ALL SELECT CAST(PATID AS DOUBLE) FROM ecg WHERE PATID IS NOT NULL
)
