-- The first 100 events of subject 10000001 in timeline order.
SELECT *, CAST(row_number() OVER (ORDER BY subject_id ASC NULLS LAST, time ASC NULLS LAST, event_type ASC NULLS LAST, code ASC NULLS LAST, code_system ASC NULLS LAST, value_num ASC NULLS LAST, value_text ASC NULLS LAST, unit ASC NULLS LAST, comparator ASC NULLS LAST, source_table ASC NULLS LAST, provenance_id ASC NULLS LAST, encounter_id ASC NULLS LAST, site ASC NULLS LAST, ecg_id ASC NULLS LAST) AS INTEGER) AS position
FROM {mimic_event_build} m WHERE subject_id = '10000001'
ORDER BY position LIMIT 100
