WITH units AS (
    SELECT job_id, video_id, duration,
           CASE WHEN regexp_full_match(duration, 'P(\d{1,9}D)?(T(\d{1,9}H)?(\d{1,9}M)?(\d{1,9}S)?)?')
                THEN [('0' || regexp_extract(duration, '(\d+)' || unit, 1))::BIGINT FOR unit IN ['D', 'H', 'M', 'S']]
           END AS amounts
    FROM {{flatten_videos}}
)
SELECT job_id, video_id, duration,
       printf('%02d:%02d:%02d', amounts[1] * 24 + amounts[2], amounts[3], amounts[4]) AS overall_time,
       amounts[1] * 24 + amounts[2] AS hours, amounts[3] AS minutes, amounts[4] AS seconds
FROM units
