-- Count and percentage of ECGs with each disease flag, formatted for display.
WITH f AS {ecg_comorbidity_flags},
t AS (SELECT count(*) AS total, COALESCE(sum(hx_circulatory), 0) AS c, COALESCE(sum(hx_endocrine), 0) AS e,
             COALESCE(sum(hx_respiratory), 0) AS r FROM f),
l AS (SELECT 'circulatory' AS disease, c AS n, total FROM t UNION ALL SELECT 'endocrine', e, total FROM t
      UNION ALL SELECT 'respiratory', r, total FROM t)
SELECT disease, CAST(n AS BIGINT) AS n, COALESCE(100.0 * n / NULLIF(total, 0), 0.0) AS pct,
       format('{:,}', CAST(n AS BIGINT)) || ' (' || printf('%.2f', round(COALESCE(100.0 * n / NULLIF(total, 0), 0.0), 2)) || '%)' AS display
FROM l
