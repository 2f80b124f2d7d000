WITH raw_keys AS (
    SELECT 'titles' AS dataset, job_id, id::VARCHAR AS load_key FROM {{extract_catalog}}
    UNION ALL SELECT 'videos', job_id, video_id FROM {{extract_videos}}
    UNION ALL SELECT 'chart_global', job_id, week::VARCHAR FROM {{read_global_feed}}
    UNION ALL SELECT 'chart_countries', job_id, week::VARCHAR FROM {{read_country_feed}}
    UNION ALL SELECT 'most_popular', job_id, extraction_date::VARCHAR FROM {{read_popular_feed}}
), stage_keys AS (
    SELECT 'titles' AS dataset, id::VARCHAR AS load_key FROM titles
    UNION ALL SELECT 'chart_global', week::VARCHAR FROM chart_global
    UNION ALL SELECT 'chart_countries', week::VARCHAR FROM chart_countries
    UNION ALL SELECT 'most_popular', extraction_date::VARCHAR FROM most_popular
), counted AS (
    SELECT dataset, job_id, count(*) AS raw_rows, count(load_key) FILTER (known IS NULL) AS new_rows
    FROM raw_keys LEFT JOIN (SELECT DISTINCT *, true AS known FROM stage_keys) USING (dataset, load_key)
    GROUP BY ALL
)
SELECT dataset, job_id, coalesce(raw_rows, 0) AS raw_rows, coalesce(new_rows, 0) AS new_rows,
       coalesce(old_rows, 0) + coalesce(new_rows, 0) AS stage_rows
FROM {{latest_landed_job}}
LEFT JOIN counted USING (dataset, job_id)
LEFT JOIN (SELECT dataset, count(*) AS old_rows FROM stage_keys GROUP BY dataset) USING (dataset)
