-- Per subject, the first death-disposition abstract in file order gives the death date.
WITH d AS (
  SELECT CAST(PATID AS BIGINT) AS PATID, DISDATE_DT, pos FROM (SELECT *, row_number() OVER () AS pos FROM dad)
  WHERE trim(DISP) IN ('7', '8', '10', '11') AND DISDATE_DT IS NOT NULL AND PATID IS NOT NULL
),
f AS (SELECT PATID, arg_min_null(DISDATE_DT, pos) AS death_date FROM d GROUP BY PATID)
SELECT u.PATID, f.death_date, CASE WHEN f.death_date IS NOT NULL THEN 'DAD' END AS death_source
FROM {subject_universe} u LEFT JOIN f ON f.PATID = u.PATID
