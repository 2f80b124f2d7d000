SELECT show_type, term, count(*) AS df, ln((1 + n) / (1 + df)) + 1 AS idf
FROM {{term_counts}} JOIN (SELECT show_type, count(*) AS n FROM {{training_rows}} GROUP BY show_type) USING (show_type)
GROUP BY show_type, term, n
