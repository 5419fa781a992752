-- Duplicates, matches and fan-out of episode_order between ECGs and episodes.
WITH k AS (SELECT episode_order, count(*) AS n FROM episodes WHERE episode_order IS NOT NULL GROUP BY 1),
s AS (
  SELECT count(*) AS "rows", count(e.episode_order) AS keyed_rows, count(DISTINCT e.episode_order) AS distinct_keys,
         count(*) FILTER (WHERE k.n IS NOT NULL) AS matched_rows, COALESCE(sum(k.n), 0) AS join_rows
  FROM ecg e LEFT JOIN k ON k.episode_order = e.episode_order
)
SELECT "rows", keyed_rows, distinct_keys, keyed_rows - distinct_keys AS duplicate_rows, matched_rows,
       CAST(join_rows AS BIGINT) AS join_rows, COALESCE(join_rows / NULLIF(matched_rows, 0), 0.0) AS fan_out
FROM s
