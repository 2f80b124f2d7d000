SELECT line_id, job_id, f[1] AS country_name, f[2] AS country_code, try_cast(f[3] AS DATE) AS week, f[4] AS category,
       try_cast(f[5] AS INT) AS weekly_rank, f[6] AS show_title, f[7] AS season_title,
       try_cast(f[8] AS INT) AS cumulative_weeks_in_top_10
FROM {{feed_fields}}
WHERE dataset = 'chart_countries' AND len(f) = 8
  AND regexp_full_match(f[3], '\d{4}-\d\d-\d\d') AND week IS NOT NULL
  AND list_bool_and(
      [x IS NULL OR (regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS INT) IS NOT NULL) FOR x IN [f[5], f[8]]]
  )
