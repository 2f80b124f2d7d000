WITH listed AS (
    SELECT job_id, response_id, request_key, json_extract(document, '$.shows[*]') AS entries
    FROM {{json_responses}}
    WHERE endpoint = 'catalog' AND NOT list_contains(json_keys(document), 'message')
)
SELECT job_id, response_id, show_pos,
       try_cast(entry ->> 'id' AS BIGINT) AS id,
       entry ->> 'itemType' AS item_type,
       entry ->> 'showType' AS show_type,
       entry ->> 'imdbId' AS imdb_id,
       entry ->> 'tmdbId' AS tmdb_id,
       entry ->> 'title' AS title,
       entry ->> 'overview' AS overview,
       try_cast(entry ->> 'releaseYear' AS DOUBLE) AS release_year,
       entry ->> 'originalTitle' AS original_title,
       from_json(entry -> 'genres', '[{"id": "VARCHAR", "name": "VARCHAR"}]') AS genres,
       from_json(entry -> 'directors', '["VARCHAR"]') AS directors,
       from_json(entry -> 'cast', '["VARCHAR"]') AS cast_members,
       try_cast(entry ->> 'rating' AS BIGINT) AS rating,
       try_cast(entry ->> 'runtime' AS DOUBLE) AS runtime,
       try_cast(request_key AS BIGINT) AS crawl_year,
       try_cast(entry ->> 'firstAirYear' AS DOUBLE) AS first_air_year,
       try_cast(entry ->> 'lastAirYear' AS DOUBLE) AS last_air_year,
       from_json(entry -> 'creators', '["VARCHAR"]') AS creators,
       try_cast(entry ->> 'seasonCount' AS DOUBLE) AS season_count,
       try_cast(entry ->> 'episodeCount' AS DOUBLE) AS episode_count
FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry, unnest(range(len(entries)))::INT AS show_pos FROM listed)
