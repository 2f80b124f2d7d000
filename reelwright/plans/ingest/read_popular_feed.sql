SELECT line_id, job_id, f[1] AS category, try_cast(f[2] AS INT) AS list_rank, f[3] AS show_title, f[4] AS season_title,
       try_cast(f[5] AS BIGINT) AS hours_viewed_first_91_days, try_cast(f[6] AS DOUBLE) AS run_time,
       try_cast(f[7] AS BIGINT) AS views_first_91_days,
       date_trunc('week', try_strptime(job_id[1:8], '%Y%m%d'))::DATE + 1 AS extraction_date
FROM {{feed_fields}}
WHERE dataset = 'most_popular' AND len(f) = 7 AND extraction_date IS NOT NULL
  AND (f[2] IS NULL OR list_rank IS NOT NULL)
  AND list_bool_and([x IS NULL OR regexp_full_match(x, '[+-]?\d{1,18}') FOR x IN [f[2], f[5], f[7]]])
  AND coalesce(regexp_full_match(f[6], '[+-]?\d+(\.\d+)?'), true)
