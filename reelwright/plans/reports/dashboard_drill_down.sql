WITH trends AS (
    SELECT country_name, show_title,
           list(week ORDER BY week, weekly_hours_viewed NULLS LAST) AS trend_weeks,
           list(weekly_hours_viewed ORDER BY week, weekly_hours_viewed NULLS LAST) AS trend_hours
    FROM {{country_weekly_trend}}
    GROUP BY ALL
)
SELECT country_name, place, show_title, total_hours, trend_weeks, trend_hours,
       id AS title_id, label, genres, rating, overview, runtime, item_type
FROM {{top_country_titles}}
JOIN trends USING (country_name, show_title)
LEFT JOIN {{title_details}} ON title = show_title
