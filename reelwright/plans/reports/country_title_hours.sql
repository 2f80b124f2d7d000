SELECT country_name, show_title, count(DISTINCT country_row) AS country_rows,
       sum(weekly_hours_viewed)::BIGINT AS total_hours, max(chart_global.week) AS latest_week
FROM (SELECT *, row_number() OVER () AS country_row FROM chart_countries) JOIN chart_global USING (show_title)
WHERE country_name IS NOT NULL
GROUP BY ALL
