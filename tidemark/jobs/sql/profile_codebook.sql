-- Profile of the dictionary's code and title columns, values as stored.
SELECT true AS has_columns, count(*) AS "rows", count(*) FILTER (WHERE icd_code IS NULL) AS null_codes,
       count(*) FILTER (WHERE long_title IS NULL) AS null_descriptions, count(DISTINCT icd_code) AS distinct_codes,
       count(*) - count(DISTINCT icd_code) AS duplicate_codes
FROM icd_dictionary
