WITH batch AS (
    SELECT * EXCLUDE (job_id)
    FROM {{read_country_feed}}
    WHERE job_id = (SELECT job_id FROM {{latest_landed_job}} WHERE dataset = 'chart_countries')
      AND week IN (SELECT week FROM chart_countries)
)
SELECT batch.*, CASE WHEN count(stage.week) = 0 THEN 'missing' ELSE 'changed' END AS reason
FROM batch
LEFT JOIN chart_countries AS stage
       ON stage.week = batch.week
      AND stage.country_name IS NOT DISTINCT FROM batch.country_name
      AND stage.category IS NOT DISTINCT FROM batch.category
      AND stage.weekly_rank IS NOT DISTINCT FROM batch.weekly_rank
GROUP BY ALL
HAVING NOT bool_or(
    stage.week IS NOT NULL
    AND stage.country_code IS NOT DISTINCT FROM batch.country_code
    AND stage.show_title IS NOT DISTINCT FROM batch.show_title
    AND stage.season_title IS NOT DISTINCT FROM batch.season_title
    AND stage.cumulative_weeks_in_top_10 IS NOT DISTINCT FROM batch.cumulative_weeks_in_top_10
)
