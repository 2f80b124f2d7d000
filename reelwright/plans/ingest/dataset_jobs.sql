-- Every dataset's distinct jobs. `age_order` sorts the valid ones from oldest to newest and is null for the rest.
SELECT dataset, job_id,
       CASE WHEN regexp_full_match(job_id, '([0-9]{12}|[0-9]{14})-[a-f0-9-]+')
            THEN [rpad(split_part(job_id, '-', 1), 14, '0'), job_id[strpos(job_id, '-') + 1:], job_id]
       END AS age_order
FROM (
    SELECT 'titles' AS dataset, job_id FROM api_responses WHERE endpoint = 'catalog'
    UNION SELECT 'videos', job_id FROM api_responses WHERE endpoint = 'video_search'
    UNION SELECT dataset, job_id FROM chart_feed_lines
          WHERE dataset IN ('chart_global', 'chart_countries', 'most_popular')
)
