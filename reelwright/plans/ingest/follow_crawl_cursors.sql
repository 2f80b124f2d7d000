WITH RECURSIVE catalog_pages AS (
    SELECT response_id, job_id, coalesce(page_cursor, '') AS page_cursor,
           document IS NULL OR list_contains(json_keys(document), 'message') AS failed,
           CASE WHEN NOT failed THEN nullif(document ->> 'nextCursor', '') END AS next_cursor
    FROM {{json_responses}}
    WHERE endpoint = 'catalog'
), walks AS (
    SELECT response_id, job_id, next_cursor, 1 AS page_no FROM catalog_pages WHERE page_cursor = ''
    UNION
    SELECT page.response_id, page.job_id, page.next_cursor, page_no + 1
    FROM walks JOIN catalog_pages AS page ON page.job_id = walks.job_id AND page.page_cursor = walks.next_cursor
    WHERE page_no < (SELECT count(*) FROM catalog_pages)
)
SELECT response_id, job_id,
       (SELECT min(page_no) FROM walks WHERE walks.response_id = page.response_id) AS page_no,
       CASE WHEN failed THEN 'error'
            WHEN next_cursor IS NULL THEN 'last'
            WHEN next_cursor IN (SELECT page_cursor FROM catalog_pages WHERE job_id = page.job_id) THEN 'continued'
            ELSE 'broken' END AS outcome
FROM catalog_pages AS page
