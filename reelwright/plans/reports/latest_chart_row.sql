SELECT DISTINCT ON (show_title) show_title, week, cumulative_weeks_in_top_10
FROM chart_global
WHERE show_title IS NOT NULL
ORDER BY week DESC, cumulative_weeks_in_top_10 DESC NULLS LAST
