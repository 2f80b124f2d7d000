SELECT job_id, video_id, coalesce(CASE WHEN comments_count > 0 THEN texts END, []) AS comments
FROM {{flatten_videos}}
LEFT JOIN (
    SELECT job_id, request_key AS video_id,
           list_filter(
               [json_extract_string(item, '$.snippet.topLevelComment.snippet.textDisplay')
                FOR item IN json_extract(document, '$.items[*]')[1:5]],
               lambda written: written IS NOT NULL
           ) AS texts
    FROM {{json_responses}}
    WHERE endpoint = 'video_comments' AND json_array_length(document, '$.items') > 0
    QUALIFY response_id = max(response_id) OVER (PARTITION BY job_id, request_key)
) USING (job_id, video_id)
