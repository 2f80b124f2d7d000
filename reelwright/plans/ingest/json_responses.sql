-- Every response, with its body as `document` if that is a complete JSON object.
SELECT * EXCLUDE (body),
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document
FROM api_responses
