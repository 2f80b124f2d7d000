-- The first record of each movie and series, under the id and type that the vector store uses.
SELECT id::VARCHAR AS content_id, CASE show_type WHEN 'movie' THEN 'movie' ELSE 'show' END AS content_type,
       title, overview
FROM {{first_records}}
WHERE show_type IN ('movie', 'series')
