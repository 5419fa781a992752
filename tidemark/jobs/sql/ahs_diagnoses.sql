-- Diagnosis events from abstract slots 1..25 and visit slots 1..10.
WITH s AS (SELECT PATID, ADMITDATE_DT AS t, 1 AS slot, DXCODE1 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 2 AS slot, DXCODE2 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 3 AS slot, DXCODE3 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 4 AS slot, DXCODE4 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 5 AS slot, DXCODE5 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 6 AS slot, DXCODE6 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 7 AS slot, DXCODE7 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 8 AS slot, DXCODE8 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 9 AS slot, DXCODE9 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 10 AS slot, DXCODE10 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 11 AS slot, DXCODE11 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 12 AS slot, DXCODE12 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 13 AS slot, DXCODE13 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 14 AS slot, DXCODE14 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 15 AS slot, DXCODE15 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 16 AS slot, DXCODE16 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 17 AS slot, DXCODE17 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 18 AS slot, DXCODE18 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 19 AS slot, DXCODE19 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 20 AS slot, DXCODE20 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 21 AS slot, DXCODE21 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 22 AS slot, DXCODE22 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 23 AS slot, DXCODE23 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 24 AS slot, DXCODE24 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, 25 AS slot, DXCODE25 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, VISIT_DATE_DT AS t, 1 AS slot, DXCODE1 AS c, 'rmt22884_ed_20211105' AS src FROM ed_visits UNION ALL SELECT PATID, VISIT_DATE_DT AS t, 2 AS slot, DXCODE2 AS c, 'rmt22884_ed_20211105' AS src FROM ed_visits UNION ALL SELECT PATID, VISIT_DATE_DT AS t, 3 AS slot, DXCODE3 AS c, 'rmt22884_ed_20211105' AS src FROM ed_visits UNION ALL SELECT PATID, VISIT_DATE_DT AS t, 4 AS slot, DXCODE4 AS c, 'rmt22884_ed_20211105' AS src FROM ed_visits UNION ALL SELECT PATID, VISIT_DATE_DT AS t, 5 AS slot, DXCODE5 AS c, 'rmt22884_ed_20211105' AS src FROM ed_visits UNION ALL SELECT PATID, VISIT_DATE_DT AS t, 6 AS slot, DXCODE6 AS c, 'rmt22884_ed_20211105' AS src FROM ed_visits UNION ALL SELECT PATID, VISIT_DATE_DT AS t, 7 AS slot, DXCODE7 AS c, 'rmt22884_ed_20211105' AS src FROM ed_visits UNION ALL SELECT PATID, VISIT_DATE_DT AS t, 8 AS slot, DXCODE8 AS c, 'rmt22884_ed_20211105' AS src FROM ed_visits UNION ALL SELECT PATID, VISIT_DATE_DT AS t, 9 AS slot, DXCODE9 AS c, 'rmt22884_ed_20211105' AS src FROM ed_visits UNION ALL SELECT PATID, VISIT_DATE_DT AS t, 10 AS slot, DXCODE10 AS c, 'rmt22884_ed_20211105' AS src FROM ed_visits),
k AS (SELECT PATID, t, slot, regexp_replace(c, '^\s+|\s+$', '', 'g') AS c, src FROM s
      WHERE PATID IS NOT NULL AND t IS NOT NULL)
SELECT CAST(CAST(PATID AS BIGINT) AS VARCHAR) AS subject_id, t AS time, 'diagnosis' AS event_type,
       'DIAGNOSIS//ICD10CA//' || c AS code, NULL::VARCHAR AS code_system, CAST(slot AS VARCHAR) AS value_num,
       NULL::VARCHAR AS value_text, NULL::VARCHAR AS unit, NULL::VARCHAR AS comparator, src AS source_table,
       NULL::VARCHAR AS provenance_id, NULL::VARCHAR AS encounter_id, NULL::VARCHAR AS site, NULL::VARCHAR AS ecg_id
FROM k WHERE c IS NOT NULL AND c <> ''
