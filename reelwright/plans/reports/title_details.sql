SELECT title, id,
       CASE WHEN isfinite(release_year) THEN title || ' (' || trunc(release_year)::BIGINT || ')'
            ELSE title END AS label,
       release_year, genres, rating, overview, runtime, item_type
FROM titles
WHERE title IN (SELECT show_title FROM chart_countries)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY id, row_no) = 1
