SELECT extraction_date, category, list_rank, show_title,
       CASE WHEN category LIKE 'TV%' THEN season_title END AS season_title,
       coalesce(cumulative_weeks_in_top_10, 1) AS cumulative_weeks_in_top_10
FROM most_popular LEFT JOIN {{latest_chart_row}} USING (show_title)
WHERE category IN ('TV (English)', 'TV (Non-English)', 'Films (English)', 'Films (Non-English)')
