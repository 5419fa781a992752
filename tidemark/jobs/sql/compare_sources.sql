-- Event rows per component in the MIMIC and AHS builds and their difference.
WITH m AS (SELECT event_type FROM {mimic_event_build} x),
a AS (SELECT event_type FROM {ahs_event_times} y),
c AS (
  SELECT src, CASE WHEN event_type IN ('encounter.start', 'encounter.end') THEN 'admissions'
                   WHEN event_type IN ('ed.entry', 'ed.exit', 'ed_visit') THEN 'eds'
                   WHEN event_type = 'diagnosis' THEN 'diagnosis' WHEN event_type = 'procedures' THEN 'procedures'
                   WHEN event_type = 'lab' THEN 'labs' WHEN event_type = 'medication.order' THEN 'medicines'
                   WHEN event_type = 'ECG' THEN 'ecgs'
                   WHEN event_type IN ('demographics.birth', 'demographics.sex') THEN 'demographics' END AS component
  FROM (SELECT 'mimic' AS src, event_type FROM m UNION ALL SELECT 'ahs', event_type FROM a)
)
SELECT component, count(*) FILTER (WHERE src = 'mimic') AS mimic, count(*) FILTER (WHERE src = 'ahs') AS ahs,
       count(*) FILTER (WHERE src = 'mimic') - count(*) FILTER (WHERE src = 'ahs') AS difference
FROM c WHERE component IS NOT NULL GROUP BY component
