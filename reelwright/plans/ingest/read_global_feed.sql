SELECT line_id, job_id, try_cast(f[1] AS DATE) AS week, f[2] AS category, try_cast(f[3] AS BIGINT) AS weekly_rank,
       f[4] AS show_title, f[5] AS season_title, try_cast(f[6] AS BIGINT) AS weekly_hours_viewed,
       try_cast(f[7] AS DOUBLE) AS run_time, try_cast(f[8] AS DOUBLE) AS weekly_views,
       try_cast(f[9] AS BIGINT) AS cumulative_weeks_in_top_10, lower(f[10]) = 'true' AS is_staggered_launch,
       f[11] AS episode_launch_details
FROM {{feed_fields}}
WHERE dataset = 'chart_global' AND len(f) = 11
  AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND week IS NOT NULL
  AND list_bool_and([x IS NULL OR regexp_full_match(x, '[+-]?\d{1,18}') FOR x IN [f[3], f[6], f[9]]])
  AND list_bool_and([x IS NULL OR regexp_full_match(x, '[+-]?\d+(\.\d+)?') FOR x IN [f[7], f[8]]])
  AND coalesce(lower(f[10]) IN ('true', 'false'), true)
