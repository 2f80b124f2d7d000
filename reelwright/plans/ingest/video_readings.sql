-- Every usable details response as typed columns, retries included.
SELECT job_id, request_key AS video_id, response_id, fetched_at,
       try_cast(item ->> '$.statistics.viewCount' AS BIGINT) AS views,
       try_cast(item ->> '$.statistics.likeCount' AS BIGINT) AS likes,
       try_cast(item ->> '$.statistics.favoriteCount' AS BIGINT) AS favorites,
       try_cast(item ->> '$.statistics.commentCount' AS BIGINT) AS comments_count,
       item ->> '$.snippet.title' AS title,
       item ->> '$.snippet.description' AS description,
       item ->> '$.snippet.categoryId' AS category_id,
       item ->> '$.snippet.thumbnails.default.url' AS thumbnail_url,
       item ->> '$.contentDetails.duration' AS duration,
       try_cast(item ->> '$.snippet.publishedAt' AS TIMESTAMP) AS published_at
FROM (SELECT *, document -> '$.items[0]' AS item FROM {{json_responses}})
WHERE endpoint = 'video_details' AND request_key IS NOT NULL AND json_array_length(document, '$.items') > 0
