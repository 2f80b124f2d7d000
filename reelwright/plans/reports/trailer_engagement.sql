SELECT extracted_title, count(*) AS n_videos, sum(views)::BIGINT AS total_views, sum(likes)::BIGINT AS total_likes,
       sum(comments_count)::BIGINT AS total_comments,
       (SELECT min(id) FROM titles WHERE titles.title = extracted_title) AS title_id,
       (SELECT sum(weekly_hours_viewed)::BIGINT FROM chart_global WHERE show_title = extracted_title) AS chart_hours,
       (SELECT count(DISTINCT week) FROM chart_global WHERE show_title = extracted_title) AS chart_weeks
FROM (SELECT DISTINCT * FROM {{load_videos}})
WHERE extracted_title <> ''
GROUP BY extracted_title
