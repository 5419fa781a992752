-- Lab events: value from valuenum, else the first number in the result text.
WITH t AS (
  SELECT *, CASE WHEN regexp_replace(value, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'None', '<NA>') THEN NULL
                 ELSE regexp_replace(value, '^\s+|\s+$', '', 'g') END AS vt,
            CASE WHEN regexp_replace(valueuom, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'None', '<NA>') THEN NULL
                 ELSE regexp_replace(valueuom, '^\s+|\s+$', '', 'g') END AS u
  FROM labevents
  WHERE subject_id IS NOT NULL AND charttime IS NOT NULL AND itemid IS NOT NULL
)
SELECT CAST(subject_id AS VARCHAR) AS subject_id, charttime AS time, 'lab' AS event_type,
       'LAB//MIMIC//' || CAST(itemid AS VARCHAR) AS code, 'MIMIC_LAB_ITEMID' AS code_system,
       CAST(COALESCE(CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END,
                     TRY_CAST(NULLIF(regexp_extract(vt, '([-+]?\d+(\.\d+)?)', 1), '') AS DOUBLE)) AS VARCHAR) AS value_num,
       vt AS value_text, u AS unit,
       NULLIF(regexp_extract(value, '^\s*(<=|>=|<|>)', 1), '') AS comparator,
       'hosp.labevents' AS source_table, CAST(labevent_id AS VARCHAR) AS provenance_id,
       CAST(hadm_id AS VARCHAR) AS encounter_id, NULL::VARCHAR AS site, NULL::VARCHAR AS ecg_id
FROM t
