-- The unquoted fields of every data line of the chart feeds, with missing values as null.
SELECT line_id, job_id, dataset,
       [nullif(nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''), 'N/A')
        FOR field IN string_split(line_text, chr(9))] AS f
FROM chart_feed_lines
WHERE line_no <> 0 AND line_text <> ''
