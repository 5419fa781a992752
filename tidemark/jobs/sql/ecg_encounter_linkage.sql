-- ECG to emergency stay and hospital admission links with encounter times.
WITH r AS (SELECT * FROM ecg_records WHERE subject_id IS NOT NULL AND study_id IS NOT NULL),
l AS (
  SELECT subject_id, study_id, ecg_time, COALESCE(ed_hadm_id, hosp_hadm_id) AS hadm_id, ed_stay_id AS stay_id FROM r
  WHERE ed_stay_id IS NOT NULL OR ed_hadm_id IS NOT NULL
  UNION ALL
  SELECT subject_id, study_id, ecg_time, hosp_hadm_id, NULL FROM r
  WHERE hosp_hadm_id IS NOT NULL AND ((ed_stay_id IS NULL AND ed_hadm_id IS NULL)
        OR (ed_hadm_id IS NOT NULL AND ed_hadm_id <> hosp_hadm_id))
  UNION ALL
  SELECT subject_id, study_id, ecg_time, NULL, NULL FROM r
  WHERE ed_stay_id IS NULL AND ed_hadm_id IS NULL AND hosp_hadm_id IS NULL
),
d AS (SELECT DISTINCT * FROM l),
a AS (SELECT hadm_id, arg_min_null(admittime, pos) AS admittime, arg_min_null(dischtime, pos) AS dischtime
      FROM (SELECT *, row_number() OVER () AS pos FROM admissions) GROUP BY hadm_id),
s AS (SELECT stay_id, arg_min_null(intime, pos) AS intime, arg_min_null(outtime, pos) AS outtime
      FROM (SELECT *, row_number() OVER () AS pos FROM edstays) GROUP BY stay_id)
SELECT d.subject_id, d.study_id, d.ecg_time, CAST(d.hadm_id AS BIGINT) AS hadm_id, a.admittime AS hosp_start_time,
       a.dischtime AS hosp_end_time, CAST(d.stay_id AS BIGINT) AS stay_id, s.intime AS ed_start_time, s.outtime AS ed_end_time
FROM d LEFT JOIN a ON a.hadm_id = d.hadm_id LEFT JOIN s ON s.stay_id = d.stay_id
