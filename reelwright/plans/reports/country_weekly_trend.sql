SELECT country_name, show_title, chart_global.week, weekly_hours_viewed, count(*) AS copies
FROM {{top_country_titles}}
JOIN chart_countries USING (country_name, show_title)
JOIN chart_global USING (show_title)
GROUP BY ALL
