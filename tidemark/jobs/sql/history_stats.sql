-- Summary of the episode diagnosis history.
SELECT count(*) AS episodes, count(*) FILTER (WHERE len(dx_codes) > 0) AS with_codes,
       COALESCE(count(*) FILTER (WHERE len(dx_codes) > 0) / NULLIF(count(*), 0), 0.0) AS share_with_codes,
       CAST(COALESCE(sum(len(dx_codes)), 0) AS BIGINT) AS total_codes,
       COALESCE(sum(len(dx_codes)) / NULLIF(count(*), 0), 0.0) AS mean_codes
FROM {episode_dx_history} h
