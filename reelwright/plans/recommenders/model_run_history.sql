WITH last_logged AS (
    SELECT DISTINCT ON (job_id, content_type, metric_name) *
    FROM run_metrics
    ORDER BY created_at DESC NULLS LAST, metric_value DESC NULLS LAST
), measured AS (
    SELECT job_id, content_type,
           min(metric_value) FILTER (metric_name = 'MAP@K') AS map_at_k,
           min(metric_value) FILTER (metric_name = 'Coverage') AS coverage,
           min(metric_value) FILTER (metric_name = 'Intra-list Similarity') AS intra_list_similarity
    FROM last_logged
    GROUP BY ALL
)
SELECT job_id, content_type, created_at,
       [entry.parameter_value FOR entry IN run_parameters IF entry.parameter_name = 'k'][1] AS k,
       [entry.parameter_value FOR entry IN run_parameters IF entry.parameter_name = 'metric'][1] AS metric,
       map_at_k, coverage, intra_list_similarity,
       lag(map_at_k IGNORE NULLS) OVER (
           PARTITION BY content_type ORDER BY created_at NULLS FIRST, job_id
       ) AS previous_map_at_k,
       map_at_k - previous_map_at_k AS map_change
FROM model_runs LEFT JOIN measured USING (job_id, content_type)
