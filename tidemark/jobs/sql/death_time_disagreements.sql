-- Subjects whose date of death and in-hospital death time differ by more than a day.
SELECT subject_id, dod, in_hosp_deathtime, time_diff_days FROM {mimic_death_table} d
WHERE dod IS NOT NULL AND in_hosp_deathtime IS NOT NULL AND NOT is_consistent
