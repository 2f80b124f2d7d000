WITH calls AS (
    SELECT job_id, endpoint, document IS NULL AS is_unreadable,
           coalesce(list_has_any(json_keys(document), ['message', 'error']), false) AS failed,
           coalesce(json_array_length(document, CASE endpoint WHEN 'catalog' THEN '$.shows' ELSE '$.items' END), 0) AS n
    FROM {{json_responses}}
)
SELECT job_id, endpoint, count(*) AS calls,
       count(*) FILTER (is_unreadable) AS unreadable,
       count(*) FILTER (failed) AS errors,
       count(*) FILTER (NOT is_unreadable AND NOT failed AND n = 0) AS empty_calls,
       coalesce(sum(n) FILTER (NOT failed), 0)::BIGINT AS records
FROM calls
GROUP BY ALL
