-- Prior diagnosis codes per episode from the subject's other encounters in the 1825 days before it.
WITH ev AS (
  SELECT CAST(PATID AS BIGINT) AS PATID, episode_order AS ev_episode, ADMITDATE_DT AS lo, DISDATE_DT AS hi, 'dad' AS kind,
         list_filter(list_transform([DXCODE1, DXCODE2, DXCODE3, DXCODE4, DXCODE5, DXCODE6, DXCODE7, DXCODE8, DXCODE9, DXCODE10, DXCODE11, DXCODE12, DXCODE13, DXCODE14, DXCODE15, DXCODE16, DXCODE17, DXCODE18, DXCODE19, DXCODE20, DXCODE21, DXCODE22, DXCODE23, DXCODE24, DXCODE25], lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x IS NOT NULL AND x <> '') AS codes
  FROM dad WHERE ADMITDATE_DT IS NOT NULL AND DISDATE_DT IS NOT NULL AND PATID IS NOT NULL
  UNION ALL
  SELECT CAST(PATID AS BIGINT), episode_order, VISIT_DATE_DT, VISIT_DATE_DT, 'ed',
         list_filter(list_transform([DXCODE1, DXCODE2, DXCODE3, DXCODE4, DXCODE5, DXCODE6, DXCODE7, DXCODE8, DXCODE9, DXCODE10], lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x IS NOT NULL AND x <> '')
  FROM ed_visits WHERE VISIT_DATE_DT IS NOT NULL AND PATID IS NOT NULL
),
ep AS (SELECT episode_order, CAST(PATID AS BIGINT) AS PATID, lower(type) AS t,
              start_date - INTERVAL 1825 DAY AS wlo, start_date - INTERVAL 1 DAY AS whi FROM episodes),
m AS (
  SELECT DISTINCT ep.episode_order, unnest(ev.codes) AS code FROM ep JOIN ev ON ev.PATID = ep.PATID
  WHERE ev.lo <= ep.whi AND ev.hi >= ep.wlo AND ep.episode_order IS DISTINCT FROM ev.ev_episode
    AND (ev.kind = 'dad' OR ep.t IS DISTINCT FROM 'inp')
),
l AS (SELECT episode_order, list_sort(list(code)) AS codes FROM m GROUP BY 1)
SELECT e.episode_order, COALESCE(l.codes, []::VARCHAR[]) AS dx_codes FROM episodes e LEFT JOIN l USING (episode_order)
