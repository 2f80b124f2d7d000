SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY round(view_rate, 9) DESC NULLS LAST, show_title NULLS LAST
       )::INT AS place,
       show_title, total_hours, total_views, view_rate
FROM {{viewing_totals}}
QUALIFY place <= 5
