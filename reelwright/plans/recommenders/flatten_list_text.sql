WITH pieces AS (
    SELECT request_id, unnest(['genres', 'cast_members', 'directors']) AS field,
           string_split(trim(coalesce(unnest([genres, cast_members, directors]), ''), '[]'), ',') AS items,
           '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$' AS outer_space
    FROM rec_requests
)
SELECT request_id, field,
       array_to_string(
           [trim(regexp_replace(string_split(item, ':')[-1], outer_space, '', 'g'), '''"') FOR item IN items], ' '
       ) AS value_text,
       array_to_string([trim(regexp_replace(item, outer_space, '', 'g'), '''"') FOR item IN items], ' ') AS item_text
FROM pieces
