-- Medication order events coded by normalized product code, with dose value and a readable summary.
WITH c AS (
  SELECT *,
    CASE WHEN regexp_replace(ndc, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'None', '<NA>') THEN NULL
         ELSE regexp_replace(ndc, '^\s+|\s+$', '', 'g') END AS s_ndc,
    CASE WHEN regexp_replace(dose_val_rx, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'None', '<NA>') THEN NULL ELSE regexp_replace(dose_val_rx, '^\s+|\s+$', '', 'g') END AS c_dose,
    CASE WHEN regexp_replace(dose_unit_rx, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'None', '<NA>') THEN NULL ELSE regexp_replace(dose_unit_rx, '^\s+|\s+$', '', 'g') END AS c_unit,
    CASE WHEN regexp_replace(form_val_disp, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'None', '<NA>') THEN NULL ELSE regexp_replace(form_val_disp, '^\s+|\s+$', '', 'g') END AS c_fval,
    CASE WHEN regexp_replace(form_unit_disp, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'None', '<NA>') THEN NULL ELSE regexp_replace(form_unit_disp, '^\s+|\s+$', '', 'g') END AS c_funit,
    CASE WHEN regexp_replace(prod_strength, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'None', '<NA>') THEN NULL ELSE regexp_replace(prod_strength, '^\s+|\s+$', '', 'g') END AS c_strength,
    CASE WHEN regexp_replace(frequency, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'None', '<NA>') THEN NULL ELSE regexp_replace(frequency, '^\s+|\s+$', '', 'g') END AS c_freq,
    CASE WHEN regexp_replace(route, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'None', '<NA>') THEN NULL ELSE regexp_replace(route, '^\s+|\s+$', '', 'g') END AS c_route,
    CASE WHEN regexp_replace(drug, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'None', '<NA>') THEN NULL ELSE regexp_replace(drug, '^\s+|\s+$', '', 'g') END AS c_drug,
    CASE WHEN regexp_replace(formulary_drug_cd, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'None', '<NA>') THEN NULL ELSE regexp_replace(formulary_drug_cd, '^\s+|\s+$', '', 'g') END AS c_form,
    CASE WHEN regexp_replace(gsn, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaN', 'None', '<NA>') THEN NULL ELSE regexp_replace(gsn, '^\s+|\s+$', '', 'g') END AS c_gsn,
    CASE WHEN isnan(doses_per_24_hrs) THEN NULL ELSE doses_per_24_hrs END AS per_day
  FROM prescriptions
),
n AS (
  SELECT *,
    CASE WHEN regexp_matches(s_ndc, '^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$')
              AND TRY_CAST(s_ndc AS DOUBLE) = floor(TRY_CAST(s_ndc AS DOUBLE))
         THEN CAST(CAST(TRY_CAST(s_ndc AS DOUBLE) AS DECIMAL(38, 0)) AS VARCHAR) ELSE s_ndc END AS norm_ndc,
    CASE WHEN regexp_matches(regexp_replace(dose_val_rx, '^\s+|\s+$', '', 'g'), '^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$')
         THEN TRY_CAST(regexp_replace(dose_val_rx, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dose
  FROM c
)
SELECT CAST(subject_id AS VARCHAR) AS subject_id, starttime AS time, 'medication.order' AS event_type,
       'MEDICINE//NDC//' || norm_ndc AS code, 'NDC' AS code_system,
       CAST(CASE WHEN dose IS NOT NULL AND per_day IS NOT NULL THEN dose * per_day ELSE dose END AS VARCHAR) AS value_num,
       concat_ws(' | ',
         'dose=' || NULLIF(trim(COALESCE(c_dose, '') || ' ' || COALESCE(c_unit, '')), ''),
         'form=' || NULLIF(trim(COALESCE(c_fval, '') || ' ' || COALESCE(c_funit, '')), ''),
         'strength=' || c_strength, 'freq=' || c_freq, 'doses_per_24hrs=' || CAST(per_day AS VARCHAR),
         'route=' || c_route, 'drug=' || c_drug, 'formulary=' || c_form, 'gsn=' || c_gsn) AS value_text,
       regexp_replace(dose_unit_rx, '^\s+|\s+$', '', 'g') AS unit, NULL::VARCHAR AS comparator,
       'hosp.prescriptions' AS source_table, CAST(pharmacy_id AS VARCHAR) AS provenance_id,
       CAST(hadm_id AS VARCHAR) AS encounter_id, NULL::VARCHAR AS site, NULL::VARCHAR AS ecg_id
FROM n
WHERE subject_id IS NOT NULL AND starttime IS NOT NULL AND norm_ndc IS NOT NULL
