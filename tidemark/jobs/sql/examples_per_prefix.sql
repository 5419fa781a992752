-- The first three events in timeline order for each top-level code prefix.
SELECT * EXCLUDE (r), CAST(r AS INTEGER) AS rank FROM (
  SELECT *, split_part(code, '//', 1) AS prefix,
         row_number() OVER (PARTITION BY split_part(code, '//', 1) ORDER BY subject_id ASC NULLS LAST, time ASC NULLS LAST, event_type ASC NULLS LAST, code ASC NULLS LAST, code_system ASC NULLS LAST, value_num ASC NULLS LAST, value_text ASC NULLS LAST, unit ASC NULLS LAST, comparator ASC NULLS LAST, source_table ASC NULLS LAST, provenance_id ASC NULLS LAST, encounter_id ASC NULLS LAST, site ASC NULLS LAST, ecg_id ASC NULLS LAST) AS r
  FROM {mimic_event_build} m WHERE code IS NOT NULL
) WHERE r <= 3
