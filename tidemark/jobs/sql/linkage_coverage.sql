-- Coverage of the ECG linkage table.
SELECT (SELECT count(*) FROM ecg_records) AS source_rows, count(*) AS linkage_rows,
       count(DISTINCT study_id) AS distinct_studies, count(hadm_id) AS with_hadm, count(stay_id) AS with_stay,
       count(hosp_start_time) AS with_hosp_times, count(ed_start_time) AS with_ed_times,
       count(*) FILTER (WHERE hadm_id IS NOT NULL AND stay_id IS NOT NULL) AS both_ids,
       count(*) FILTER (WHERE hadm_id IS NULL AND stay_id IS NULL) AS unlinked
FROM {ecg_encounter_linkage} k
