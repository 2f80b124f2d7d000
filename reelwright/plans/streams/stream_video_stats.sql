SELECT video_id, count(*) OVER so_far AS readings, fetched_at, views, likes, comments_count,
       views - first_value(views) OVER so_far AS views_gained
FROM {{video_readings}}
WINDOW so_far AS (PARTITION BY video_id ORDER BY fetched_at, response_id)
QUALIFY readings = count(*) OVER (PARTITION BY video_id)
