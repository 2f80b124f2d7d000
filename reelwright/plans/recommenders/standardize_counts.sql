SELECT id, episode_z, season_z,
       sqrt((id IN (SELECT id FROM {{term_counts}}))::INT + episode_z ** 2 + season_z ** 2) AS vector_norm
FROM (
    SELECT id,
           (episode_count - avg(episode_count) OVER ())
               / coalesce(nullif(stddev_pop(episode_count) OVER (), 0), 1) AS episode_z,
           (season_count - avg(season_count) OVER ())
               / coalesce(nullif(stddev_pop(season_count) OVER (), 0), 1) AS season_z
    FROM {{training_rows}}
    WHERE show_type = 'series'
)
