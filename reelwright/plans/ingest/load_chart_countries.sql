SELECT *, false AS is_new FROM chart_countries
UNION ALL
SELECT * EXCLUDE (line_id, job_id), true
FROM {{read_country_feed}}
WHERE job_id = (SELECT job_id FROM {{latest_landed_job}} WHERE dataset = 'chart_countries')
  AND week NOT IN (SELECT week FROM chart_countries)
