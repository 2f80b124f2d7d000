SELECT *, count(*) OVER (PARTITION BY content_type) AS num_entries
FROM {{embeddable_titles}}
ANTI JOIN (SELECT id AS content_id, content_type FROM embedded_ledger) USING (content_id, content_type)
