SELECT title, id, show_type, overview, genres, cast_members, directors, count(*) OVER (PARTITION BY title) AS n_rows
FROM titles
WHERE title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title ORDER BY id DESC, row_no DESC) = 1
