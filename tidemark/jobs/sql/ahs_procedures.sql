-- Procedure events from abstract slots 1..20, each at its own date or the admission date.
WITH s AS (SELECT PATID, COALESCE(PROCSTDT1_DT, ADMITDATE_DT) AS t, 1 AS slot, PROCCODE1 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT2_DT, ADMITDATE_DT) AS t, 2 AS slot, PROCCODE2 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT3_DT, ADMITDATE_DT) AS t, 3 AS slot, PROCCODE3 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT4_DT, ADMITDATE_DT) AS t, 4 AS slot, PROCCODE4 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT5_DT, ADMITDATE_DT) AS t, 5 AS slot, PROCCODE5 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT6_DT, ADMITDATE_DT) AS t, 6 AS slot, PROCCODE6 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT7_DT, ADMITDATE_DT) AS t, 7 AS slot, PROCCODE7 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT8_DT, ADMITDATE_DT) AS t, 8 AS slot, PROCCODE8 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT9_DT, ADMITDATE_DT) AS t, 9 AS slot, PROCCODE9 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT10_DT, ADMITDATE_DT) AS t, 10 AS slot, PROCCODE10 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT11_DT, ADMITDATE_DT) AS t, 11 AS slot, PROCCODE11 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT12_DT, ADMITDATE_DT) AS t, 12 AS slot, PROCCODE12 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT13_DT, ADMITDATE_DT) AS t, 13 AS slot, PROCCODE13 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT14_DT, ADMITDATE_DT) AS t, 14 AS slot, PROCCODE14 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT15_DT, ADMITDATE_DT) AS t, 15 AS slot, PROCCODE15 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT16_DT, ADMITDATE_DT) AS t, 16 AS slot, PROCCODE16 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT17_DT, ADMITDATE_DT) AS t, 17 AS slot, PROCCODE17 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT18_DT, ADMITDATE_DT) AS t, 18 AS slot, PROCCODE18 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT19_DT, ADMITDATE_DT) AS t, 19 AS slot, PROCCODE19 AS c FROM dad UNION ALL SELECT PATID, COALESCE(PROCSTDT20_DT, ADMITDATE_DT) AS t, 20 AS slot, PROCCODE20 AS c FROM dad),
k AS (SELECT PATID, t, slot, regexp_replace(c, '^\s+|\s+$', '', 'g') AS c FROM s WHERE PATID IS NOT NULL)
SELECT CAST(CAST(PATID AS BIGINT) AS VARCHAR) AS subject_id, t AS time, 'procedures' AS event_type,
       'PROCEDURE//CCI//' || c AS code, NULL::VARCHAR AS code_system, CAST(slot AS VARCHAR) AS value_num,
       NULL::VARCHAR AS value_text, NULL::VARCHAR AS unit, NULL::VARCHAR AS comparator,
       'rmt22884_dad_20211105' AS source_table, NULL::VARCHAR AS provenance_id, NULL::VARCHAR AS encounter_id,
       NULL::VARCHAR AS site, NULL::VARCHAR AS ecg_id
FROM k WHERE c IS NOT NULL AND c <> '' AND t IS NOT NULL
