-- The MIMIC event table: every component's events, unioned by column.
SELECT * FROM {mimic_admissions} a
UNION ALL SELECT * FROM {mimic_ed_stays} b
UNION ALL SELECT * FROM {mimic_hosp_diagnoses} c
UNION ALL SELECT * FROM {mimic_labs} d
UNION ALL SELECT * FROM {mimic_medications} e
UNION ALL SELECT * FROM {mimic_ecgs} f
UNION ALL SELECT * FROM {mimic_demographics} g
