-- Each ECG with the nearest abstract and emergency visit of its episode.
WITH e AS (
  SELECT PATID, COALESCE(NULLIF(regexp_extract(ecgId, 'N''([^'']+)''', 1), ''),
                         regexp_replace(regexp_replace(regexp_replace(ecgId, '^N''', ''), '''$', ''), '^\s+|\s+$', '', 'g')) AS ecg_id,
         dateAcquired, episode_order FROM ecg
),
a AS (SELECT DISTINCT episode_order, dateAcquired FROM e WHERE episode_order IS NOT NULL AND dateAcquired IS NOT NULL),
dn AS (
  SELECT a.episode_order, a.dateAcquired,
         arg_min(struct_pack(adm := d.ADMITDATE_DT, dis := d.DISDATE_DT),
                 (abs(epoch_us(d.ADMITDATE_DT) - epoch_us(a.dateAcquired)), d.ADMITDATE_DT, d.DISDATE_DT)) AS b
  FROM a JOIN dad d ON d.episode_order = a.episode_order WHERE d.ADMITDATE_DT IS NOT NULL GROUP BY 1, 2
),
vn AS (
  SELECT a.episode_order, a.dateAcquired,
         min_by(v.VISIT_DATE_DT, (abs(epoch_us(v.VISIT_DATE_DT) - epoch_us(a.dateAcquired)), v.VISIT_DATE_DT)) AS visit
  FROM a JOIN ed_visits v ON v.episode_order = a.episode_order WHERE v.VISIT_DATE_DT IS NOT NULL GROUP BY 1, 2
)
SELECT e.PATID, e.ecg_id, e.dateAcquired, e.episode_order, dn.b.adm AS ADMITDATE_DT, dn.b.dis AS DISDATE_DT,
       vn.visit AS VISIT_DATE_DT
FROM e LEFT JOIN dn ON dn.episode_order = e.episode_order AND dn.dateAcquired = e.dateAcquired
       LEFT JOIN vn ON vn.episode_order = e.episode_order AND vn.dateAcquired = e.dateAcquired
