SELECT CASE show_type WHEN 'movie' THEN 'movie' ELSE 'show' END AS content_type, row_no, id, title
FROM titles
WHERE show_type IN ('movie', 'series')
