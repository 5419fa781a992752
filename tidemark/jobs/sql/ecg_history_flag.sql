-- ECGs whose subject has an I10-I15 coded episode overlapping five years before through its episode end.
WITH hits AS (
  SELECT episode_order FROM dad WHERE list_bool_or(list_transform([DXCODE1, DXCODE2, DXCODE3, DXCODE4, DXCODE5, DXCODE6, DXCODE7, DXCODE8, DXCODE9, DXCODE10, DXCODE11, DXCODE12, DXCODE13, DXCODE14, DXCODE15, DXCODE16, DXCODE17, DXCODE18, DXCODE19, DXCODE20, DXCODE21, DXCODE22, DXCODE23, DXCODE24, DXCODE25], lambda x: COALESCE(regexp_matches(x, 'I1[0-5]'), false)))
  UNION SELECT episode_order FROM ed_visits WHERE list_bool_or(list_transform([DXCODE1, DXCODE2, DXCODE3, DXCODE4, DXCODE5, DXCODE6, DXCODE7, DXCODE8, DXCODE9, DXCODE10], lambda x: COALESCE(regexp_matches(x, 'I1[0-5]'), false)))
),
ev AS (SELECT CAST(PATID AS BIGINT) AS PATID, start_date, end_date FROM episodes WHERE episode_order IN (SELECT episode_order FROM hits WHERE episode_order IS NOT NULL)),
w AS (SELECT e.*, e.dateAcquired - INTERVAL 5 YEAR AS lo, p.end_date AS hi
      FROM ecg e LEFT JOIN episodes p ON p.episode_order = e.episode_order)
SELECT PATID, ecgId, dateAcquired,
       COALESCE(lo IS NOT NULL AND hi IS NOT NULL AND EXISTS (
         SELECT 1 FROM ev WHERE ev.PATID = w.PATID AND ev.start_date <= w.hi AND ev.end_date >= w.lo), false) AS has_history
FROM w
