-- Complete timelines of the first 100 subjects in text order.
SELECT * FROM {mimic_event_build} m
WHERE subject_id IN (SELECT DISTINCT subject_id FROM {mimic_event_build} n WHERE subject_id IS NOT NULL
                     ORDER BY subject_id LIMIT 100)
