-- Size, age, sex, history and deaths of each record set of the study.
WITH s AS MATERIALIZED (SELECT * FROM {ecg_study_table} t),
m AS (
  SELECT * FROM s UNION ALL SELECT * REPLACE ('Full Data sets' AS set_name) FROM s
  UNION ALL SELECT * REPLACE ('First ecg per patient' AS set_name) FROM s WHERE first_ecg
)
SELECT n.set_name, count(m.PATID) AS n_ecgs, count(DISTINCT m.PATID) AS n_subjects, avg(age) AS mean_age, stddev_samp(age) AS sd_age,
       100 * avg(CAST(sex = 'F' AS INTEGER)) AS pct_female, 100 * avg(CAST(has_EHR_1yr_lookback AS INTEGER)) AS pct_history,
       count(death_30d) AS n_labelled_30d, 100 * avg(death_30d) AS pct_death_30d,
       count(death_365d) AS n_labelled_365d, 100 * avg(death_365d) AS pct_death_365d
FROM (VALUES ('Development set'), ('Holdout set'), ('Full Data sets'), ('First ecg per patient')) n(set_name)
LEFT JOIN m ON m.set_name = n.set_name GROUP BY n.set_name
