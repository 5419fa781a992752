-- ECG records flagged when the subject has a non-ECG event in the year before.
WITH ev AS (SELECT subject_id, time FROM {mimic_event_build} m
            WHERE time IS NOT NULL AND source_table IS DISTINCT FROM 'ECG_RECORDS')
SELECT r.subject_id, r.study_id, r.ecg_time,
       COALESCE(r.ecg_time IS NOT NULL AND EXISTS (
         SELECT 1 FROM ev WHERE ev.subject_id = CAST(r.subject_id AS VARCHAR)
           AND ev.time >= r.ecg_time - INTERVAL 365 DAY AND ev.time < r.ecg_time), false) AS has_EHR_1yr_lookback
FROM ecg_records r
