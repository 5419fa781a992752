-- Entry and exit events per emergency stay, each kept only with a subject and a time.
SELECT * FROM (
  SELECT CAST(subject_id AS VARCHAR) AS subject_id, intime AS time, 'ed.entry' AS event_type,
         'ADMIT//ED//' || COALESCE(arrival_transport, '') AS code, 'EVENT' AS code_system,
         NULL::VARCHAR AS value_num, NULL::VARCHAR AS value_text, NULL::VARCHAR AS unit, NULL::VARCHAR AS comparator,
         'ed.edstays' AS source_table, NULL::VARCHAR AS provenance_id, NULL::VARCHAR AS encounter_id,
         NULL::VARCHAR AS site, NULL::VARCHAR AS ecg_id
  FROM edstays
  UNION ALL
  SELECT CAST(subject_id AS VARCHAR), outtime, 'ed.exit', 'DISCHARGE//ED//' || COALESCE(disposition, ''), 'EVENT',
         NULL, NULL, NULL, NULL, 'ed.edstays', NULL, NULL, NULL, NULL
  FROM edstays
) WHERE subject_id IS NOT NULL AND time IS NOT NULL
