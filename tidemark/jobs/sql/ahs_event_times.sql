-- Per AHS build component: event type, subject, time and source table (no code text).
SELECT 'encounter.start' AS event_type, CAST(CAST(PATID AS BIGINT) AS VARCHAR) AS subject_id, ADMITDATE_DT AS time,
       'rmt22884_dad_20211105' AS source_table FROM dad WHERE PATID IS NOT NULL
UNION ALL SELECT 'encounter.end', CAST(CAST(PATID AS BIGINT) AS VARCHAR), DISDATE_DT, 'rmt22884_dad_20211105' FROM dad WHERE PATID IS NOT NULL
UNION ALL SELECT 'ed_visit', CAST(PATID AS VARCHAR), VISIT_DATE_DT, 'rmt22884_ed_20211105' FROM ed_visits
  WHERE PATID IS NOT NULL AND VISIT_DATE_DT IS NOT NULL
UNION ALL SELECT 'diagnosis', CAST(CAST(PATID AS BIGINT) AS VARCHAR), t, src FROM (SELECT PATID, ADMITDATE_DT AS t, DXCODE1 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE2 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE3 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE4 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE5 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE6 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE7 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE8 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE9 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE10 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE11 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE12 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE13 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE14 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE15 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE16 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE17 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE18 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE19 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE20 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE21 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE22 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE23 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE24 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT PATID, ADMITDATE_DT AS t, DXCODE25 AS c, 'rmt22884_dad_20211105' AS src FROM dad UNION ALL SELECT CAST(PATID AS DOUBLE), VISIT_DATE_DT, DXCODE1, 'rmt22884_ed_20211105' FROM ed_visits UNION ALL SELECT CAST(PATID AS DOUBLE), VISIT_DATE_DT, DXCODE2, 'rmt22884_ed_20211105' FROM ed_visits UNION ALL SELECT CAST(PATID AS DOUBLE), VISIT_DATE_DT, DXCODE3, 'rmt22884_ed_20211105' FROM ed_visits UNION ALL SELECT CAST(PATID AS DOUBLE), VISIT_DATE_DT, DXCODE4, 'rmt22884_ed_20211105' FROM ed_visits UNION ALL SELECT CAST(PATID AS DOUBLE), VISIT_DATE_DT, DXCODE5, 'rmt22884_ed_20211105' FROM ed_visits UNION ALL SELECT CAST(PATID AS DOUBLE), VISIT_DATE_DT, DXCODE6, 'rmt22884_ed_20211105' FROM ed_visits UNION ALL SELECT CAST(PATID AS DOUBLE), VISIT_DATE_DT, DXCODE7, 'rmt22884_ed_20211105' FROM ed_visits UNION ALL SELECT CAST(PATID AS DOUBLE), VISIT_DATE_DT, DXCODE8, 'rmt22884_ed_20211105' FROM ed_visits UNION ALL SELECT CAST(PATID AS DOUBLE), VISIT_DATE_DT, DXCODE9, 'rmt22884_ed_20211105' FROM ed_visits UNION ALL SELECT CAST(PATID AS DOUBLE), VISIT_DATE_DT, DXCODE10, 'rmt22884_ed_20211105' FROM ed_visits) d
  WHERE PATID IS NOT NULL AND t IS NOT NULL AND regexp_replace(c, '^\s+|\s+$', '', 'g') <> ''
UNION ALL SELECT 'procedures', CAST(CAST(PATID AS BIGINT) AS VARCHAR), t, 'rmt22884_dad_20211105' FROM (SELECT PATID, COALESCE(PROCSTDT1_DT, ADMITDATE_DT) AS t, PROCCODE1 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT2_DT, ADMITDATE_DT) AS t, PROCCODE2 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT3_DT, ADMITDATE_DT) AS t, PROCCODE3 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT4_DT, ADMITDATE_DT) AS t, PROCCODE4 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT5_DT, ADMITDATE_DT) AS t, PROCCODE5 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT6_DT, ADMITDATE_DT) AS t, PROCCODE6 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT7_DT, ADMITDATE_DT) AS t, PROCCODE7 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT8_DT, ADMITDATE_DT) AS t, PROCCODE8 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT9_DT, ADMITDATE_DT) AS t, PROCCODE9 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT10_DT, ADMITDATE_DT) AS t, PROCCODE10 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT11_DT, ADMITDATE_DT) AS t, PROCCODE11 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT12_DT, ADMITDATE_DT) AS t, PROCCODE12 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT13_DT, ADMITDATE_DT) AS t, PROCCODE13 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT14_DT, ADMITDATE_DT) AS t, PROCCODE14 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT15_DT, ADMITDATE_DT) AS t, PROCCODE15 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT16_DT, ADMITDATE_DT) AS t, PROCCODE16 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT17_DT, ADMITDATE_DT) AS t, PROCCODE17 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT18_DT, ADMITDATE_DT) AS t, PROCCODE18 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT19_DT, ADMITDATE_DT) AS t, PROCCODE19 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT20_DT, ADMITDATE_DT) AS t, PROCCODE20 AS c FROM dad) p
  WHERE PATID IS NOT NULL AND t IS NOT NULL AND regexp_replace(c, '^\s+|\s+$', '', 'g') <> ''
UNION ALL SELECT 'ECG', CAST(PATID AS VARCHAR), dateAcquired, 'AHS_ECG' FROM ecg WHERE PATID IS NOT NULL AND dateAcquired IS NOT NULL
