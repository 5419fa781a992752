-- AHS waveform events with the unwrapped tracing id, numbered among kept rows in file order.
SELECT CAST(PATID AS VARCHAR) AS subject_id, dateAcquired AS time, 'ECG' AS event_type, 'ECG//WAVEFORM' AS code,
       'AHS_ECG' AS code_system, NULL::VARCHAR AS value_num,
       COALESCE(COALESCE(NULLIF(regexp_extract(ecgId, 'N''([^'']+)''', 1), ''),
                         regexp_replace(regexp_replace(regexp_replace(ecgId, '^N''', ''), '''$', ''), '^\s+|\s+$', '', 'g')), '') AS value_text,
       NULL::VARCHAR AS unit, NULL::VARCHAR AS comparator, 'AHS_ECG' AS source_table, CAST(pos AS VARCHAR) AS provenance_id,
       NULL::VARCHAR AS encounter_id, NULL::VARCHAR AS site, NULL::VARCHAR AS ecg_id
FROM (SELECT *, row_number() OVER (ORDER BY file_pos) AS pos
      FROM (SELECT *, row_number() OVER () AS file_pos FROM ecg)
      WHERE PATID IS NOT NULL AND dateAcquired IS NOT NULL)
