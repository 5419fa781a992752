-- Events of subjects that have an ECG record.
SELECT * FROM {mimic_event_build} m
WHERE subject_id IN (SELECT CAST(subject_id AS VARCHAR) FROM ecg_records WHERE subject_id IS NOT NULL)
