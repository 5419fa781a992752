-- Admission and discharge events, two per admissions row.
SELECT CAST(subject_id AS VARCHAR) AS subject_id, admittime AS time, 'encounter.start' AS event_type,
       'ADMIT//HOSP//' || COALESCE(admission_type, '') AS code, 'EVENT' AS code_system,
       NULL::VARCHAR AS value_num, NULL::VARCHAR AS value_text, NULL::VARCHAR AS unit, NULL::VARCHAR AS comparator,
       'hosp.admissions' AS source_table, NULL::VARCHAR AS provenance_id, NULL::VARCHAR AS encounter_id,
       NULL::VARCHAR AS site, NULL::VARCHAR AS ecg_id
FROM admissions
UNION ALL
SELECT CAST(subject_id AS VARCHAR), dischtime, 'encounter.end',
       'DISCHARGE//HOSP//' || COALESCE(discharge_location, ''), 'EVENT',
       NULL, NULL, NULL, NULL, 'hosp.admissions', NULL, NULL, NULL, NULL
FROM admissions
