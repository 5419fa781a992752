-- Each assigned AHS ECG with its record set, age, sex, death labels and prior-year history.
WITH ids AS (
  SELECT regexp_replace(regexp_replace(ecgId, '^N''', ''), '''$', '') AS ecg_id, bool_or('holdout' IN (fold_1, fold_2, fold_3, fold_4, fold_5)) AS held
  FROM study_ecgs WHERE fold_1 IN ('train', 'test') OR 'holdout' IN (fold_1, fold_2, fold_3, fold_4, fold_5) GROUP BY 1
),
flagged AS (
  SELECT DISTINCT PATID, ecg_id, dateAcquired AS ecg_time, has_EHR_1yr_lookback FROM {ahs_ecg_lookback_flag} l
  WHERE PATID IS NOT NULL AND ecg_id IS NOT NULL AND dateAcquired IS NOT NULL
),
r AS (SELECT flagged.*, COALESCE(held, false) AS held FROM flagged JOIN ids USING (ecg_id)),
early AS (SELECT ecg_id FROM r WHERE held QUALIFY row_number() OVER (PARTITION BY PATID ORDER BY ecg_time, ecg_id) = 1),
p AS (
  SELECT PATID, arg_min_null(DOB, pos) AS birth, upper(trim(arg_min_null(SEX, pos))) AS sex
  FROM (SELECT *, row_number() OVER () AS pos FROM study_ecgs) WHERE PATID IS NOT NULL GROUP BY PATID
),
d AS (SELECT DISTINCT patient_id AS PATID, ecg_time, horizon_days, death_label FROM {death_horizon_labels} h)
SELECT r.PATID, r.ecg_id, r.ecg_time, CASE WHEN held THEN 'Holdout set' ELSE 'Development set' END AS set_name,
       r.ecg_id IN (SELECT ecg_id FROM early) AS first_ecg, epoch_us(r.ecg_time - birth) / 86400e6 / 365.25 AS age,
       CASE WHEN p.PATID IS NULL THEN NULL WHEN sex IN ('M', 'MALE') THEN 'M' WHEN sex IN ('F', 'FEMALE') THEN 'F' ELSE 'O' END AS sex,
       a.death_label AS death_30d, b.death_label AS death_365d, has_EHR_1yr_lookback
FROM r LEFT JOIN p ON p.PATID = r.PATID
LEFT JOIN d a ON a.PATID = r.PATID AND a.ecg_time = r.ecg_time AND a.horizon_days = 30
LEFT JOIN d b ON b.PATID = r.PATID AND b.ecg_time = r.ecg_time AND b.horizon_days = 365
