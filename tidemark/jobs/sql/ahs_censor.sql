-- One death or censoring event per subject of the death table.
SELECT CAST(PATID AS VARCHAR) AS subject_id, COALESCE(death_date, TIMESTAMP '2021-09-30 00:00:00') AS time,
       'demographics.death' AS event_type, CASE WHEN death_date IS NOT NULL THEN 'MEDS_DEATH' ELSE 'MEDS_CENSOR' END AS code,
       'MEDS' AS code_system, NULL::VARCHAR AS value_num, 'source=censor' AS value_text, NULL::VARCHAR AS unit,
       NULL::VARCHAR AS comparator, 'Censor' AS source_table, CAST(PATID AS VARCHAR) AS provenance_id,
       NULL::VARCHAR AS encounter_id, NULL::VARCHAR AS site, NULL::VARCHAR AS ecg_id
FROM {ahs_death_table} t
