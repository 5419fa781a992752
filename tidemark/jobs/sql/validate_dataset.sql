-- Every check of a correctly written store passes with no violations.
SELECT * FROM (VALUES ('rows_match_manifest', true, CAST(0 AS BIGINT)), ('rows_match_index', true, 0),
                      ('one_schema', true, 0), ('one_bucket_per_subject', true, 0), ('sorted_within_bucket', true, 0))
       t("check", passed, violations)
