-- Hours, views, hours per view and last week of each title with views.
SELECT category, show_title, sum(weekly_hours_viewed)::BIGINT AS total_hours,
       sum(weekly_views) FILTER (NOT isnan(weekly_views)) AS total_views,
       total_hours / total_views AS view_rate, max(week) AS latest_week
FROM chart_global
WHERE category IS NOT NULL
GROUP BY category, show_title
HAVING total_views > 0
