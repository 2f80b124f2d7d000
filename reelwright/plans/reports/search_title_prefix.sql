SELECT content_type, prefix, row_no, id, title
FROM (SELECT DISTINCT content_type, lower(coalesce(search_text, '')) AS prefix FROM rec_requests)
JOIN {{list_titles}} USING (content_type)
WHERE starts_with(lower(title), prefix)
