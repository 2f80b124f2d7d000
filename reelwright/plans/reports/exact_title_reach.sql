-- The true counts that the reach estimates stand for.
SELECT show_title, count(*) AS chart_rows, count(DISTINCT country_name) AS countries,
       count(DISTINCT (country_name, week)) AS country_weeks
FROM chart_countries
WHERE show_title IS NOT NULL AND country_name IS NOT NULL
GROUP BY show_title
