-- Subjects per death source and their share of all subjects.
SELECT COALESCE(death_source, 'none') AS death_source, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM {ahs_death_table} t GROUP BY 1
