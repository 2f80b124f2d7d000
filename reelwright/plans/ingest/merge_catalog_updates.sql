WITH loaded AS (
    SELECT * EXCLUDE (row_no) FROM {{first_records}}
), newest AS (
    SELECT * EXCLUDE (response_id, show_pos, dataset, age_order)
    FROM {{extract_catalog}} JOIN {{dataset_jobs}} USING (job_id)
    WHERE dataset = 'titles' AND age_order IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY age_order DESC, response_id DESC, show_pos DESC) = 1
), same AS (
    SELECT * EXCLUDE (job_id) FROM newest INTERSECT SELECT * FROM loaded
)
SELECT * EXCLUDE (job_id),
       CASE WHEN id IN (SELECT id FROM same) THEN 'unchanged'
            WHEN id IN (SELECT id FROM loaded) THEN 'updated'
            ELSE 'inserted' END AS action,
       job_id
FROM newest
UNION ALL
SELECT *, 'kept', NULL FROM loaded ANTI JOIN newest USING (id)
