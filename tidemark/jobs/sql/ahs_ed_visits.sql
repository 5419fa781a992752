-- One arrival event per emergency visit with a subject and a time.
SELECT CAST(CAST(PATID AS BIGINT) AS VARCHAR) AS subject_id, VISIT_DATE_DT AS time, 'ed_visit' AS event_type,
       'ADMIT//ED//' || COALESCE(ADMITBYAMB, '') AS code, 'AHS_ED' AS code_system,
       NULL::VARCHAR AS value_num, NULL::VARCHAR AS value_text, NULL::VARCHAR AS unit, NULL::VARCHAR AS comparator,
       'rmt22884_ed_20211105' AS source_table, NULL::VARCHAR AS provenance_id, NULL::VARCHAR AS encounter_id,
       NULL::VARCHAR AS site, NULL::VARCHAR AS ecg_id
FROM ed_visits
WHERE PATID IS NOT NULL AND VISIT_DATE_DT IS NOT NULL
