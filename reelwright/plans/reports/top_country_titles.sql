SELECT country_name,
       row_number() OVER (PARTITION BY country_name ORDER BY total_hours DESC NULLS LAST, show_title)::INT AS place,
       show_title, total_hours, latest_week
FROM {{country_title_hours}}
QUALIFY place <= 5
