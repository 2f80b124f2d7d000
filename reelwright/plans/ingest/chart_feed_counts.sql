-- What each chart download held.
WITH good AS (
    SELECT line_id, week AS period FROM {{read_global_feed}}
    UNION ALL SELECT line_id, week FROM {{read_country_feed}}
    UNION ALL SELECT line_id, extraction_date FROM {{read_popular_feed}}
)
SELECT job_id, dataset, count(period) AS rows_written,
       count(*) FILTER (line_no <> 0 AND line_text <> '' AND period IS NULL) AS bad_lines,
       min(period) AS first_period, max(period) AS last_period
FROM chart_feed_lines LEFT JOIN good USING (line_id)
WHERE dataset IN ('chart_global', 'chart_countries', 'most_popular')
GROUP BY ALL
