SELECT dataset, arg_max(job_id, age_order) AS job_id, count(age_order) AS valid_jobs,
       count(job_id) - count(age_order) AS ignored_jobs
FROM (SELECT unnest(['titles', 'videos', 'chart_global', 'chart_countries', 'most_popular']) AS dataset)
LEFT JOIN {{dataset_jobs}} USING (dataset)
GROUP BY dataset
