-- Prior procedure codes per episode from the subject's other inpatient stays in the 1825 days before it.
WITH ev AS (
  SELECT CAST(PATID AS BIGINT) AS PATID, episode_order AS ev_episode, ADMITDATE_DT AS lo, DISDATE_DT AS hi,
         list_filter(list_transform([PROCCODE1, PROCCODE2, PROCCODE3, PROCCODE4, PROCCODE5, PROCCODE6, PROCCODE7, PROCCODE8, PROCCODE9, PROCCODE10, PROCCODE11, PROCCODE12, PROCCODE13, PROCCODE14, PROCCODE15, PROCCODE16, PROCCODE17, PROCCODE18, PROCCODE19, PROCCODE20], lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x IS NOT NULL AND x <> '') AS codes
  FROM dad WHERE ADMITDATE_DT IS NOT NULL AND DISDATE_DT IS NOT NULL AND PATID IS NOT NULL
),
ep AS (SELECT episode_order, CAST(PATID AS BIGINT) AS PATID, start_date - INTERVAL 1825 DAY AS wlo,
              start_date - INTERVAL 1 DAY AS whi FROM episodes),
m AS (
  SELECT DISTINCT ep.episode_order, unnest(ev.codes) AS code FROM ep JOIN ev ON ev.PATID = ep.PATID
  WHERE ev.lo <= ep.whi AND ev.hi >= ep.wlo AND ep.episode_order IS DISTINCT FROM ev.ev_episode
),
l AS (SELECT episode_order, list_sort(list(code)) AS codes FROM m GROUP BY 1)
SELECT e.episode_order, CAST(e.PATID AS BIGINT) AS PATID, e.start_date, COALESCE(l.codes, []::VARCHAR[]) AS proc_codes
FROM episodes e LEFT JOIN l USING (episode_order)
