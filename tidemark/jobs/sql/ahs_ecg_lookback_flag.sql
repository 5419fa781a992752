-- AHS ECGs flagged when the subject has a non-ECG event in the year before, with the waveform file name.
WITH ev AS (SELECT subject_id, time FROM {ahs_event_times} e
            WHERE time IS NOT NULL AND source_table NOT IN ('AHS_ECG', 'Globalmeasurements')),
g AS (
  SELECT PATID, dateAcquired,
         COALESCE(NULLIF(regexp_extract(ecgId, 'N''([^'']+)''', 1), ''),
                  regexp_replace(regexp_replace(regexp_replace(ecgId, '^N''', ''), '''$', ''), '^\s+|\s+$', '', 'g')) AS ecg_id
  FROM ecg
)
SELECT PATID, ecg_id, dateAcquired, ecg_id || '.xml.npy.gz' AS path,
       COALESCE(PATID IS NOT NULL AND dateAcquired IS NOT NULL AND EXISTS (
         SELECT 1 FROM ev WHERE ev.subject_id = CAST(g.PATID AS VARCHAR)
           AND ev.time >= g.dateAcquired - INTERVAL 365 DAY AND ev.time < g.dateAcquired), false) AS has_EHR_1yr_lookback
FROM g
