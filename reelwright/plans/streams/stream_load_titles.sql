SELECT * EXCLUDE (dataset, age_order)
FROM {{extract_catalog}} JOIN {{dataset_jobs}} USING (job_id)
WHERE dataset = 'titles' AND age_order IS NOT NULL AND id IS NOT NULL AND id NOT IN (SELECT id FROM titles)
QUALIFY rank() OVER (PARTITION BY id ORDER BY age_order) = 1
