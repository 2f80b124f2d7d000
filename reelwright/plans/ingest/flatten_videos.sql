SELECT * EXCLUDE (response_id, fetched_at)
FROM {{video_readings}}
QUALIFY response_id = max(response_id) OVER (PARTITION BY job_id, video_id)
