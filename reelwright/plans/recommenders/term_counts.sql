-- How often each complete title holds each of its terms.
SELECT id, show_type, term, count(*) AS term_count
FROM (SELECT *, unnest(regexp_extract_all(lower(feature_text), '[\p{L}\p{N}_]{2,}')) AS term FROM {{training_rows}})
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY ALL
