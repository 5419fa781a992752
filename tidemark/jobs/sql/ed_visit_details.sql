-- Emergency visit events with slot counts and a readable summary, numbered in file order.
WITH k AS (
  SELECT *, row_number() OVER (ORDER BY file_pos) AS pos,
         len(list_filter([DXCODE1, DXCODE2, DXCODE3, DXCODE4, DXCODE5, DXCODE6, DXCODE7, DXCODE8, DXCODE9, DXCODE10], lambda c: c IS NOT NULL)) AS n_dx,
         len(list_filter([PROCCODE1, PROCCODE2, PROCCODE3, PROCCODE4, PROCCODE5, PROCCODE6, PROCCODE7, PROCCODE8, PROCCODE9, PROCCODE10], lambda c: c IS NOT NULL)) AS n_px
  FROM (SELECT *, row_number() OVER () AS file_pos FROM ed_visits)
  WHERE PATID IS NOT NULL AND VISIT_DATE_DT IS NOT NULL
)
SELECT CAST(CAST(PATID AS BIGINT) AS VARCHAR) AS subject_id, VISIT_DATE_DT AS time, 'ed_visit' AS event_type,
       'ADMIT//ED//' || COALESCE(ADMITBYAMB, '') AS code, 'AHS_ED' AS code_system, NULL::VARCHAR AS value_num,
       'patid=' || CAST(CAST(PATID AS BIGINT) AS VARCHAR) || ' | visit_date=' || strftime(VISIT_DATE_DT, '%Y-%m-%d')
         || ' | dx_count=' || CAST(n_dx AS VARCHAR) || ' | proc_count=' || CAST(n_px AS VARCHAR) AS value_text,
       NULL::VARCHAR AS unit, NULL::VARCHAR AS comparator, 'rmt22884_ed_20211105' AS source_table,
       CAST(pos AS VARCHAR) AS provenance_id, NULL::VARCHAR AS encounter_id, NULL::VARCHAR AS site, NULL::VARCHAR AS ecg_id,
       'emergency_department' AS encounter_type, CAST(n_dx AS VARCHAR) AS diagnosis_count, CAST(n_px AS VARCHAR) AS procedure_count
FROM k
