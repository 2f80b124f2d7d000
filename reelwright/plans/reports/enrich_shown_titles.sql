SELECT request_id, row_no, titles.title,
       CASE WHEN titles.cast_members IS NOT NULL
            THEN coalesce(array_to_string(titles.cast_members, ', '), '') END AS cast_members,
       titles.overview,
       coalesce(array_to_string([genre.name FOR genre IN titles.genres], ', '), '') AS genres
FROM rec_requests JOIN titles ON list_contains(shown_titles, titles.title)
