-- Waveform events numbered by their position among kept rows in file order.
SELECT CAST(subject_id AS VARCHAR) AS subject_id, ecg_time AS time, 'ECG' AS event_type, 'ECG//WAVEFORM' AS code,
       'MIMIC_ECG' AS code_system, NULL::VARCHAR AS value_num, path AS value_text, NULL::VARCHAR AS unit,
       NULL::VARCHAR AS comparator, 'ECG_RECORDS' AS source_table, CAST(pos AS VARCHAR) AS provenance_id,
       NULL::VARCHAR AS encounter_id, NULL::VARCHAR AS site, NULL::VARCHAR AS ecg_id
FROM (SELECT *, row_number() OVER (ORDER BY file_pos) AS pos
      FROM (SELECT *, row_number() OVER () AS file_pos FROM ecg_records)
      WHERE subject_id IS NOT NULL AND ecg_time IS NOT NULL)
