SELECT content_type, job_id, model_path, metric_value, run_metrics.created_at
FROM run_metrics JOIN model_runs USING (job_id, content_type)
WHERE metric_name = 'MAP@K'
QUALIFY row_number() OVER (
    PARTITION BY content_type ORDER BY run_metrics.created_at DESC NULLS LAST, job_id DESC, metric_value DESC NULLS LAST
) = 1
