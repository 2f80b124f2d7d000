SELECT request_id, coalesce(genres, cast_members, directors, overview) IS NOT NULL AS has_text,
       list_words || ' ' || coalesce(overview, '') AS feature_text,
       [n FOR n IN [try_cast(episode_count AS DOUBLE)] IF isfinite(n)][1] AS episode_count,
       [n FOR n IN [try_cast(season_count AS DOUBLE)] IF isfinite(n)][1] AS season_count
FROM rec_requests
JOIN (
    SELECT request_id,
           string_agg(value_text, ' ' ORDER BY list_position(['genres', 'cast_members', 'directors'], field))
               AS list_words
    FROM {{flatten_list_text}}
    GROUP BY request_id
) USING (request_id)
