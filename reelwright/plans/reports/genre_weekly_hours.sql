WITH known AS (
    SELECT DISTINCT ON (title) title AS show_title, list_distinct([genre.id FOR genre IN genres]) AS genre_ids
    FROM titles
    ORDER BY id, row_no
), counting AS (
    SELECT week, show_title, coalesce(weekly_hours_viewed, 0) AS row_hours,
           sum(row_hours) OVER (PARTITION BY week) AS week_hours,
           unnest(CASE WHEN len(genre_ids) > 0 THEN genre_ids ELSE ['unknown'] END) AS genre_id
    FROM chart_global LEFT JOIN known USING (show_title)
)
SELECT week, genre_id, sum(row_hours)::BIGINT AS total_hours, count(DISTINCT show_title) AS n_titles,
       total_hours / nullif(min(week_hours), 0) AS hours_share
FROM counting
GROUP BY week, genre_id
