-- The catalog as the CSV export gives it back, without the time of the export.
SELECT * REPLACE (
    nullif(item_type, '') AS item_type, nullif(show_type, '') AS show_type, nullif(imdb_id, '') AS imdb_id,
    nullif(tmdb_id, '') AS tmdb_id, nullif(title, '') AS title, nullif(overview, '') AS overview,
    nullif(original_title, '') AS original_title,
    '[' || array_to_string(
        [CASE WHEN genre IS NULL THEN 'NULL'
              ELSE printf('{''id'': %s, ''name'': %s}', coalesce(genre.id, 'NULL'), coalesce(genre.name, 'NULL')) END
         FOR genre IN genres], ', '
    ) || ']' AS genres,
    '[' || array_to_string([coalesce(person, 'NULL') FOR person IN directors], ', ') || ']' AS directors,
    '[' || array_to_string([coalesce(person, 'NULL') FOR person IN cast_members], ', ') || ']' AS cast_members,
    '[' || array_to_string([coalesce(person, 'NULL') FOR person IN creators], ', ') || ']' AS creators
)
FROM titles
