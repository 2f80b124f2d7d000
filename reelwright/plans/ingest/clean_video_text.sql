SELECT job_id, video_id, string_split(title, ' | ')[1] AS extracted_title,
       regexp_replace(
           regexp_replace(
               description, '(?s)(\n\nSUBSCRIBE|\n\nWatch on Quorvane|\r\n\r\nAbout Quorvane|\n\nAbout Quorvane).*', ''
           ),
           '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'
       ) AS description
FROM {{flatten_videos}}
