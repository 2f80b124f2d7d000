SELECT job_id, video_id, title, extracted_title, cleaned.description, category, published_at, views, likes, favorites,
       comments_count, comments, thumbnail_url, overall_time, hours, minutes, seconds
FROM {{video_search_ids}}
JOIN {{flatten_videos}} USING (job_id, video_id)
JOIN {{clean_video_text}} AS cleaned USING (job_id, video_id)
JOIN {{attach_category}} USING (job_id, video_id)
JOIN {{collect_comments}} USING (job_id, video_id)
JOIN {{parse_durations}} USING (job_id, video_id)
