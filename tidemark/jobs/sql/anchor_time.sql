-- Earliest of the ECG time and the starts of its linked stay and admission.
WITH a AS (SELECT hadm_id, arg_min_null(admittime, pos) AS admittime
           FROM (SELECT *, row_number() OVER () AS pos FROM admissions) GROUP BY hadm_id),
s AS (SELECT stay_id, arg_min_null(intime, pos) AS intime
      FROM (SELECT *, row_number() OVER () AS pos FROM edstays) GROUP BY stay_id)
SELECT r.subject_id, r.study_id, r.ecg_time, least(r.ecg_time, s.intime, a.admittime) AS anchor_time
FROM ecg_records r LEFT JOIN a ON a.hadm_id = r.hosp_hadm_id LEFT JOIN s ON s.stay_id = r.ed_stay_id
