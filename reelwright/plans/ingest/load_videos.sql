SELECT * EXCLUDE (dataset, age_order)
FROM {{extract_videos}} JOIN {{dataset_jobs}} USING (job_id)
WHERE dataset = 'videos' AND age_order IS NOT NULL
QUALIFY rank() OVER (PARTITION BY video_id ORDER BY age_order) = 1
