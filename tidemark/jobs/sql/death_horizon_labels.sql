-- Death within 30 and 365 days of each ECG, censored cases dropped.
SELECT patient_id, ecg_time, horizon_days, CAST(label_class AS INTEGER) AS death_label
FROM {death_horizon_labels_all} a WHERE label_class <> 'censored'
