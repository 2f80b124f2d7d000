SELECT * EXCLUDE (row_no), false AS is_new FROM titles
UNION ALL
SELECT * EXCLUDE (job_id, response_id, show_pos), true
FROM {{extract_catalog}}
WHERE job_id = (SELECT job_id FROM {{latest_landed_job}} WHERE dataset = 'titles')
  AND id IS NOT NULL AND id NOT IN (SELECT id FROM titles)
