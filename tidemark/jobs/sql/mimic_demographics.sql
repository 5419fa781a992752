-- Estimated birth and timeless sex events from the first patients row per subject.
WITH f AS (
  SELECT subject_id, arg_min_null(gender, pos) AS gender, arg_min_null(anchor_age, pos) AS anchor_age,
         arg_min_null(anchor_year, pos) AS anchor_year, min(pos) AS first_pos
  FROM (SELECT *, row_number() OVER () AS pos FROM patients) WHERE subject_id IS NOT NULL GROUP BY subject_id
),
g AS (SELECT f.*, regexp_replace(gender, '^\s+|\s+$', '', 'g') AS g FROM f)
SELECT CAST(subject_id AS VARCHAR) AS subject_id, make_timestamp(anchor_year - anchor_age, 1, 1, 0, 0, 0) AS time,
       'demographics.birth' AS event_type, 'MEDS_BIRTH' AS code, 'MEDS' AS code_system, NULL::VARCHAR AS value_num,
       'source=anchor_year-anchor_age | estimated' AS value_text, NULL::VARCHAR AS unit, NULL::VARCHAR AS comparator,
       'patients' AS source_table, CAST(subject_id AS VARCHAR) AS provenance_id, NULL::VARCHAR AS encounter_id,
       NULL::VARCHAR AS site, NULL::VARCHAR AS ecg_id
FROM g WHERE anchor_year IS NOT NULL AND anchor_age IS NOT NULL AND anchor_year - anchor_age > 1900
UNION ALL
SELECT CAST(subject_id AS VARCHAR), NULL::TIMESTAMP, 'demographics.sex',
       CASE WHEN upper(g) IN ('M', 'MALE') THEN 'GENDER//M' WHEN upper(g) IN ('F', 'FEMALE') THEN 'GENDER//F' ELSE 'GENDER//O' END,
       'GENDER', NULL, 'gender=' || g, NULL, NULL, 'patients', CAST(subject_id AS VARCHAR), NULL, NULL, NULL
FROM g
