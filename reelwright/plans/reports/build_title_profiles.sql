WITH mentions AS (
    SELECT show_title, week, weekly_hours_viewed FROM chart_global
    UNION ALL BY NAME SELECT show_title, country_name FROM chart_countries
    UNION ALL BY NAME
    SELECT show_title, CASE WHEN extraction_date = max(extraction_date) OVER () THEN list_rank END AS list_rank
    FROM most_popular
    UNION ALL BY NAME
    SELECT DISTINCT extracted_title AS show_title, video_id, views FROM {{load_videos}} WHERE extracted_title <> ''
), spellings AS (
    SELECT DISTINCT show_title, trim(regexp_replace(lower(show_title), '[^\p{L}\p{N}]+', ' ', 'g')) AS match_key
    FROM mentions
), links AS (
    SELECT show_title, id
    FROM spellings
    JOIN (SELECT *, trim(regexp_replace(lower(title), '[^\p{L}\p{N}]+', ' ', 'g')) AS title_key FROM titles)
      ON title = show_title OR (match_key <> '' AND title_key <> '' AND levenshtein(match_key, title_key) <= 2)
    QUALIFY row_number() OVER (
        PARTITION BY show_title ORDER BY title <> show_title, levenshtein(match_key, title_key), id
    ) = 1
)
SELECT id, show_type, title, count(DISTINCT show_title) AS n_spellings,
       sum(weekly_hours_viewed)::BIGINT AS total_hours, count(DISTINCT week) AS global_weeks,
       count(DISTINCT country_name) AS countries, min(list_rank) AS all_time_rank,
       count(video_id) AS n_videos, sum(views)::BIGINT AS trailer_views
FROM {{first_records}}
LEFT JOIN (SELECT * FROM mentions JOIN links USING (show_title)) USING (id)
GROUP BY ALL
