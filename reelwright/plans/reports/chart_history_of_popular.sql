SELECT list_category, chart_global.*
FROM chart_global
JOIN (SELECT DISTINCT category AS list_category, show_title FROM most_popular WHERE category IS NOT NULL)
     USING (show_title)
