SELECT country_name, show_title, week, sum(weekly_hours_viewed)::BIGINT AS weekly_hours_viewed
FROM (SELECT DISTINCT country_name, show_title, week FROM chart_countries WHERE country_name IS NOT NULL)
JOIN chart_global USING (show_title, week)
GROUP BY ALL
