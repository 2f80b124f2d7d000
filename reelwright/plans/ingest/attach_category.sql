SELECT job_id, video_id, category_id, coalesce(document ->> '$.items[0].snippet.title', 'Unknown') AS category
FROM {{flatten_videos}}
LEFT JOIN (
    SELECT job_id, request_key AS category_id, arg_max(document, response_id) AS document
    FROM {{json_responses}}
    WHERE endpoint = 'video_category' AND json_array_length(document, '$.items') > 0
    GROUP BY ALL
) USING (job_id, category_id)
