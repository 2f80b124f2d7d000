SELECT * EXCLUDE (dataset, age_order)
FROM {{read_country_feed}} JOIN {{dataset_jobs}} USING (job_id)
WHERE dataset = 'chart_countries' AND age_order IS NOT NULL AND week NOT IN (SELECT week FROM chart_countries)
QUALIFY rank() OVER (PARTITION BY week ORDER BY age_order) = 1
