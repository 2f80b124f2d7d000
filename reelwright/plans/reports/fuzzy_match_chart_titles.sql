SELECT show_title, id AS title_id, title AS catalog_title, levenshtein(match_key, title_key)::INT AS edits
FROM (SELECT show_title, match_key FROM {{match_chart_titles}} WHERE match_kind = 'none')
LEFT JOIN (SELECT *, trim(regexp_replace(lower(title), '[^\p{L}\p{N}]+', ' ', 'g')) AS title_key FROM titles)
       ON match_key <> '' AND title_key <> '' AND levenshtein(match_key, title_key) <= 2
QUALIFY row_number() OVER (PARTITION BY show_title ORDER BY edits, id, row_no) = 1
