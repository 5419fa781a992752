-- Emergency stay entry and exit events with stay details; entries numbered first in file order, then exits.
WITH k AS (
  SELECT *, row_number() OVER (ORDER BY file_pos) AS pos, count(*) OVER () AS n,
         floor((epoch_us(outtime) - epoch_us(intime)) / 60000000.0) AS mins
  FROM (SELECT *, row_number() OVER () AS file_pos FROM edstays)
  WHERE subject_id IS NOT NULL AND intime IS NOT NULL AND outtime IS NOT NULL
),
t AS (
  SELECT *, concat_ws(' | ', 'stay_id=' || CAST(stay_id AS VARCHAR), 'transport=' || arrival_transport,
                      'disposition=' || disposition,
                      'duration=' || CAST(CAST(floor(mins / 60) AS BIGINT) AS VARCHAR) || 'h'
                        || CAST(CAST(((mins % 60) + 60) % 60 AS BIGINT) AS VARCHAR) || 'm') AS txt
  FROM k
)
SELECT CAST(subject_id AS VARCHAR) AS subject_id, intime AS time, 'ed.entry' AS event_type,
       'ADMIT//ED//' || COALESCE(arrival_transport, '') AS code, 'EVENT' AS code_system, NULL::VARCHAR AS value_num,
       txt AS value_text, NULL::VARCHAR AS unit, NULL::VARCHAR AS comparator, 'ed.edstays' AS source_table,
       CAST(pos AS VARCHAR) AS provenance_id, CAST(stay_id AS VARCHAR) AS encounter_id, NULL::VARCHAR AS site,
       NULL::VARCHAR AS ecg_id, CAST(hadm_id AS VARCHAR) AS hadm_id, arrival_transport, disposition, gender, race
FROM t
UNION ALL
SELECT CAST(subject_id AS VARCHAR), outtime, 'ed.exit', 'DISCHARGE//ED//' || COALESCE(disposition, ''), 'EVENT', NULL,
       txt, NULL, NULL, 'ed.edstays', CAST(pos + n AS VARCHAR), CAST(stay_id AS VARCHAR), NULL, NULL,
       CAST(hadm_id AS VARCHAR), arrival_transport, disposition, gender, race
FROM t
