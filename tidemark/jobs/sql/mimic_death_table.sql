-- Recorded date of death per subject reconciled with in-hospital death times.
WITH p AS (
  SELECT subject_id, arg_min_null(dod, pos) AS dod
  FROM (SELECT *, row_number() OVER () AS pos FROM patients) WHERE subject_id IS NOT NULL GROUP BY subject_id
),
h AS (
  SELECT subject_id, min(deathtime) AS in_hosp_deathtime, count(*) AS n_death_admissions FROM admissions
  WHERE hospital_expire_flag = 1 AND deathtime IS NOT NULL GROUP BY subject_id
),
j AS (SELECT COALESCE(p.subject_id, h.subject_id) AS subject_id, p.dod, h.in_hosp_deathtime, h.n_death_admissions
      FROM p FULL OUTER JOIN h ON p.subject_id = h.subject_id)
SELECT CAST(subject_id AS BIGINT) AS subject_id, dod, in_hosp_deathtime, CAST(n_death_admissions AS BIGINT) AS n_death_admissions,
       dod IS NOT NULL AS death_in_patients, in_hosp_deathtime IS NOT NULL AS death_in_hosp,
       COALESCE(dod, in_hosp_deathtime) AS death_time,
       (epoch_us(dod) - epoch_us(in_hosp_deathtime)) / 86400000000.0 AS time_diff_days,
       COALESCE(abs(epoch_us(dod) - epoch_us(in_hosp_deathtime)) / 86400000000.0 <= 1.0, false) AS is_consistent
FROM j
