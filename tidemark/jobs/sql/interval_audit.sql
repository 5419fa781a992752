-- Abstract stay intervals audited against their episodes.
SELECT count(*) AS "rows",
       count(*) FILTER (WHERE ADMITDATE_DT > DISDATE_DT) AS start_after_stop,
       count(*) FILTER (WHERE ADMITDATE_DT IS NULL OR DISDATE_DT IS NULL) AS missing_times,
       count(*) FILTER (WHERE ADMITDATE_DT IS NOT NULL AND start_date IS NOT NULL AND ADMITDATE_DT <> start_date) AS start_unequal,
       count(*) FILTER (WHERE ADMITDATE_DT IS NOT NULL AND start_date IS NOT NULL
                        AND CAST(ADMITDATE_DT AS DATE) <> CAST(start_date AS DATE)) AS start_date_unequal,
       count(*) FILTER (WHERE (DISDATE_DT IS NULL) <> (end_date IS NULL)) AS one_end_missing
FROM dad LEFT JOIN episodes USING (episode_order)
