-- ICD-10 I-chapter diagnosis events, emergency diagnoses left out.
SELECT * FROM {mimic_event_build} m
WHERE event_type = 'diagnosis' AND starts_with(code, 'DIAGNOSIS//ICD//10//I') AND source_table IS DISTINCT FROM 'ed.diagnosis'
