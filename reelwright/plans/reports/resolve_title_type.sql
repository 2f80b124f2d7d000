SELECT request_id,
       CASE WHEN coalesce(request.title, '') = '' THEN 'missing_title'
            WHEN id IS NULL THEN 'not_found'
            WHEN show_type IN ('movie', 'series') THEN 'ok'
            ELSE 'invalid_type' END AS status,
       id AS title_id, show_type
FROM rec_requests AS request
LEFT JOIN titles ON lower(titles.title) = lower(nullif(request.title, ''))
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY id, row_no) = 1
