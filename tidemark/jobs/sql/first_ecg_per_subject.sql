-- Each subject's earliest holdout ECG, ties to the smaller study id.
SELECT subject_id, arg_min(study_id, (ecg_time, study_id)) AS study_id, min(ecg_time) AS ecg_time
FROM ecg_records
WHERE ecg_time IS NOT NULL AND strat_fold IN (0, 2, 4, 6, 9, 10, 14, 17) AND subject_id IS NOT NULL
GROUP BY subject_id
