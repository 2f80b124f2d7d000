SELECT job_id, response_id, item_pos, item ->> '$.id.videoId' AS video_id
FROM (
    SELECT job_id, response_id, unnest(json_extract(document, '$.items[*]')) AS item,
           unnest(range(json_array_length(document, '$.items')::BIGINT))::INT AS item_pos
    FROM {{json_responses}}
    WHERE endpoint = 'video_search'
)
WHERE video_id <> ''
