WITH batch AS (
    SELECT * EXCLUDE (line_id, job_id)
    FROM {{read_global_feed}}
    WHERE job_id = (SELECT job_id FROM {{latest_landed_job}} WHERE dataset = 'chart_global')
      AND category IS NOT NULL AND weekly_rank IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY week, category, weekly_rank)
)
SELECT batch.*,
       CASE WHEN count(stage.week) = 0 THEN 'inserted'
            WHEN bool_and(stage IS NOT DISTINCT FROM batch) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM batch LEFT JOIN chart_global AS stage USING (week, category, weekly_rank)
GROUP BY ALL
UNION ALL
SELECT *, 'kept' FROM chart_global ANTI JOIN batch USING (week, category, weekly_rank)
