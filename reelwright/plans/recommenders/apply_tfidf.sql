SELECT id, show_type, term, term_count,
       term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY id)) AS weight
FROM {{term_counts}} JOIN {{fit_tfidf}} USING (show_type, term)
