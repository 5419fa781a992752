-- Admission time checks: inverted, missing, repeated and inconsistent death times.
SELECT count(*) AS "rows", count(*) - count(DISTINCT hadm_id) AS repeated_rows,
       count(*) FILTER (WHERE dischtime < admittime) AS discharge_before_admission,
       count(*) FILTER (WHERE dischtime IS NULL) AS missing_discharge,
       count(*) FILTER (WHERE hospital_expire_flag = 1 AND deathtime IS NULL) AS deaths_without_time,
       count(*) FILTER (WHERE deathtime IS NOT NULL AND (deathtime < admittime OR deathtime > dischtime)) AS death_outside_stay
FROM admissions
