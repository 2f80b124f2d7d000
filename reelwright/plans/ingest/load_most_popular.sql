SELECT *, false AS is_new FROM most_popular
UNION ALL
SELECT * EXCLUDE (line_id, job_id), true
FROM {{read_popular_feed}}
WHERE job_id = (SELECT job_id FROM {{latest_landed_job}} WHERE dataset = 'most_popular')
  AND extraction_date NOT IN (SELECT extraction_date FROM most_popular)
