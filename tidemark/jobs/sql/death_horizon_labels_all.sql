-- Every (ECG row, horizon) with its label class, censored rows included.
WITH o AS (
  SELECT e.PATID AS patient_id, e.dateAcquired AS ecg_time,
         COALESCE(t.death_date, TIMESTAMP '2021-09-30 00:00:00') AS event_time, t.death_date IS NOT NULL AS death_event
  FROM ecg e LEFT JOIN {ahs_death_table} t ON t.PATID = e.PATID
  WHERE e.PATID IS NOT NULL AND e.dateAcquired IS NOT NULL
),
h AS (SELECT o.*, hz AS horizon_days, floor((epoch_us(event_time) - epoch_us(ecg_time)) / 86400000000.0) AS d
      FROM o, (VALUES (30), (365)) v(hz))
SELECT patient_id, ecg_time, CAST(horizon_days AS INTEGER) AS horizon_days,
       CASE WHEN d <= horizon_days AND death_event THEN '1' WHEN d > horizon_days THEN '0' ELSE 'censored' END AS label_class
FROM h
