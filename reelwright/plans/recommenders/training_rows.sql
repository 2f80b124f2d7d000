SELECT id, show_type, title,
       array_to_string(
           list_concat(flatten([[genre.id, genre.name] FOR genre IN genres]), cast_members, directors, [overview]), ' '
       ) AS feature_text,
       coalesce(list_sort(list_distinct([genre.id FOR genre IN genres])), []) AS genre_ids,
       CASE WHEN show_type = 'series' THEN episode_count END AS episode_count,
       CASE WHEN show_type = 'series' THEN season_count END AS season_count
FROM {{first_records}}
WHERE title IS NOT NULL AND overview IS NOT NULL
  AND (show_type = 'movie' OR (show_type = 'series' AND isfinite(episode_count) AND isfinite(season_count)))
