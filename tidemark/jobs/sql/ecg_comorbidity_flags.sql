-- 0/1 disease history flags per ECG row from its own code lists and recent hospital diagnoses.
WITH r AS (SELECT *, row_number() OVER () AS rid FROM ecg_records),
a AS (SELECT hadm_id, arg_min_null(admittime, pos) AS admittime, arg_min_null(dischtime, pos) AS dischtime
      FROM (SELECT *, row_number() OVER () AS pos FROM admissions) WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
s AS (SELECT stay_id, arg_min_null(intime, pos) AS intime
      FROM (SELECT *, row_number() OVER () AS pos FROM edstays) WHERE stay_id IS NOT NULL GROUP BY stay_id),
ra AS (
  SELECT r.*, least(r.ecg_time, s.intime, a.admittime) AS anchor_time,
         list_concat(
           COALESCE(list_filter(string_split(upper(regexp_replace(r.ed_diag_ed, '[\[\]''"\s]', '', 'g')), ','), lambda c: c <> ''), []),
           COALESCE(list_filter(string_split(upper(regexp_replace(r.hosp_diag_hosp, '[\[\]''"\s]', '', 'g')), ','), lambda c: c <> ''), []),
           COALESCE(list_filter(string_split(upper(regexp_replace(r.all_diag_all, '[\[\]''"\s]', '', 'g')), ','), lambda c: c <> ''), [])
         ) AS own
  FROM r LEFT JOIN a ON a.hadm_id = r.hosp_hadm_id LEFT JOIN s ON s.stay_id = r.ed_stay_id
),
dx AS (
  SELECT subject_id, hadm_id,
    max(CASE WHEN icd_version = 9 THEN regexp_matches(c, '^(39|40|41|42|43|44|45)') WHEN icd_version = 10 THEN regexp_matches(c, '^I') ELSE false END::INT) AS circ,
    max(CASE WHEN icd_version = 9 THEN regexp_matches(c, '^(24|25|26|27)') WHEN icd_version = 10 THEN regexp_matches(c, '^E') ELSE false END::INT) AS endo,
    max(CASE WHEN icd_version = 9 THEN regexp_matches(c, '^(46|47|48|49|50|51)') WHEN icd_version = 10 THEN regexp_matches(c, '^J') ELSE false END::INT) AS resp
  FROM (SELECT *, upper(regexp_replace(icd_code, '^\s+|\s+$', '', 'g')) AS c FROM diagnoses_icd) GROUP BY 1, 2
),
dxt AS (SELECT dx.*, COALESCE(a.dischtime, a.admittime) AS end_t FROM dx LEFT JOIN a USING (hadm_id)),
ev AS (
  SELECT ra.rid, max(dxt.circ) AS circ, max(dxt.endo) AS endo, max(dxt.resp) AS resp
  FROM ra JOIN dxt ON dxt.subject_id = ra.subject_id
  WHERE dxt.hadm_id = ra.hosp_hadm_id
     OR (dxt.end_t IS NOT NULL AND ra.anchor_time IS NOT NULL
         AND dxt.end_t >= ra.anchor_time - INTERVAL 5 YEAR AND dxt.end_t <= ra.anchor_time)
  GROUP BY 1
)
SELECT ra.subject_id, ra.study_id, ra.anchor_time,
  greatest(len(list_filter(ra.own, lambda c: regexp_matches(c, '^(39|40|41|42|43|44|45|I)'))) > 0, COALESCE(ev.circ, 0) > 0)::INT AS hx_circulatory,
  greatest(len(list_filter(ra.own, lambda c: regexp_matches(c, '^(24|25|26|27|E)'))) > 0, COALESCE(ev.endo, 0) > 0)::INT AS hx_endocrine,
  greatest(len(list_filter(ra.own, lambda c: regexp_matches(c, '^(46|47|48|49|50|51|J)'))) > 0, COALESCE(ev.resp, 0) > 0)::INT AS hx_respiratory
FROM ra LEFT JOIN ev ON ev.rid = ra.rid
