-- Hospital diagnosis events dated at admission, described by the longest codebook prefix of the same version.
WITH a AS (
  SELECT hadm_id, arg_min_null(admittime, pos) AS admittime
  FROM (SELECT *, row_number() OVER () AS pos FROM admissions) WHERE hadm_id IS NOT NULL GROUP BY hadm_id
),
d AS (
  SELECT subject_id, hadm_id, seq_num, icd_version, regexp_replace(icd_code, '^\s+|\s+$', '', 'g') AS code
  FROM diagnoses_icd WHERE subject_id IS NOT NULL
),
j AS (SELECT d.*, a.admittime FROM d JOIN a USING (hadm_id) WHERE d.code <> '' AND a.admittime IS NOT NULL),
codes AS (SELECT DISTINCT icd_version, code FROM j),
pre AS (SELECT icd_version, code, l, substr(code, 1, l) AS p FROM codes, range(1, 64) r(l) WHERE l <= length(code)),
hit AS (
  SELECT pre.icd_version, pre.code, arg_max(struct_pack(p := pre.p, d := b.description), pre.l) AS best
  FROM pre JOIN {mimic_codebook_load} b ON b.vocabulary = 'diagnosis_' || CAST(pre.icd_version AS VARCHAR) AND b.code = pre.p
  GROUP BY 1, 2
),
descr AS (
  SELECT icd_version, code, CASE WHEN best.d <> '' THEN trim(regexp_replace(best.d, '\s+', ' ', 'g')) END AS t FROM hit
)
SELECT CAST(j.subject_id AS VARCHAR) AS subject_id, j.admittime AS time, 'diagnosis' AS event_type,
       'DIAGNOSIS//ICD//' || CAST(j.icd_version AS VARCHAR) || '//' || j.code AS code, NULL::VARCHAR AS code_system,
       CAST(j.seq_num AS VARCHAR) AS value_num,
       CASE WHEN lower(descr.t) IN ('', 'unknown', 'unknown code', 'not found', 'nan', 'none', '<na>') THEN NULL
            ELSE replace(descr.t, ' | ', '; ') END AS value_text,
       NULL::VARCHAR AS unit, NULL::VARCHAR AS comparator, 'hosp.diagnoses_icd' AS source_table,
       NULL::VARCHAR AS provenance_id, NULL::VARCHAR AS encounter_id, NULL::VARCHAR AS site, NULL::VARCHAR AS ecg_id
FROM j LEFT JOIN descr ON descr.icd_version = j.icd_version AND descr.code = j.code
