-- Count and share of each label class per horizon, absent classes as zero.
WITH a AS {death_horizon_labels_all},
g AS (SELECT DISTINCT horizon_days FROM a),
grid AS (SELECT horizon_days, c AS label_class FROM g, (VALUES ('1'), ('0'), ('censored')) v(c)),
n AS (SELECT horizon_days, label_class, count(*) AS n FROM a GROUP BY 1, 2),
f AS (SELECT grid.horizon_days, grid.label_class, COALESCE(n.n, 0) AS n FROM grid LEFT JOIN n USING (horizon_days, label_class))
SELECT horizon_days, label_class, CAST(n AS BIGINT) AS n,
       COALESCE(n / NULLIF(sum(n) OVER (PARTITION BY horizon_days), 0), 0.0) AS share
FROM f
