-- Subjects split by the fold of their first labelled ECG in file order.
WITH r AS (SELECT *, row_number() OVER () AS pos FROM ecg_records),
l AS (SELECT * FROM r WHERE age IS NOT NULL AND study_id IN (SELECT study_id FROM ecg_records WHERE study_id IS NOT NULL)
      AND subject_id IS NOT NULL),
f AS (SELECT subject_id, arg_min_null(study_id, pos) AS study_id, arg_min_null(strat_fold, pos) AS strat_fold FROM l GROUP BY subject_id)
SELECT subject_id, study_id, strat_fold,
       CASE WHEN strat_fold IN (0, 2, 4, 6, 9, 10, 14, 17) THEN 'holdout' ELSE 'development' END AS split
FROM f
