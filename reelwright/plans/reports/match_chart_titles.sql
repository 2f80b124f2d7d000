WITH charted AS (
    SELECT show_title, trim(regexp_replace(lower(show_title), '[^\p{L}\p{N}]+', ' ', 'g')) AS match_key
    FROM (
        SELECT show_title FROM chart_global
        UNION SELECT show_title FROM chart_countries
        UNION SELECT show_title FROM most_popular
    )
    WHERE show_title IS NOT NULL
), matched AS (
    SELECT show_title, match_key, id,
           CASE WHEN title = show_title THEN 'exact' WHEN id IS NULL THEN 'none' ELSE 'standardized' END AS match_kind
    FROM charted
    LEFT JOIN (SELECT *, trim(regexp_replace(lower(title), '[^\p{L}\p{N}]+', ' ', 'g')) AS title_key FROM titles)
           ON title_key = match_key AND (title = show_title OR match_key <> '')
    QUALIFY match_kind = min(match_kind) OVER (PARTITION BY show_title)
)
SELECT show_title, match_key, match_kind, min(id) AS title_id, count(DISTINCT id) AS n_candidates
FROM matched
GROUP BY ALL
