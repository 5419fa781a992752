-- The diagnosis_10 codebook as written to and read back from CSV: unchanged code and description.
SELECT code, description FROM {mimic_codebook_load} b WHERE vocabulary = 'diagnosis_10'
