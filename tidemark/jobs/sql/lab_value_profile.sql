-- Per lab code: parsed values, comparators, text-only results, units and value range.
SELECT code, count(*) AS "rows", count(TRY_CAST(value_num AS DOUBLE)) AS numeric_rows,
       count(comparator) AS comparator_rows,
       count(*) FILTER (WHERE value_num IS NULL AND value_text IS NOT NULL) AS text_only_rows,
       count(*) FILTER (WHERE unit IS NULL) AS rows_without_unit, count(DISTINCT unit) AS units,
       min(TRY_CAST(value_num AS DOUBLE)) AS min_value, max(TRY_CAST(value_num AS DOUBLE)) AS max_value
FROM {mimic_labs} l GROUP BY code
