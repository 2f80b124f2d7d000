SELECT country_name, show_title, sum(weekly_hours_viewed)::BIGINT AS total_hours, count(*) AS n_weeks,
       max(week) AS latest_week,
       row_number() OVER (PARTITION BY country_name ORDER BY total_hours DESC NULLS LAST, show_title)::INT AS place
FROM {{country_trend_same_week}}
GROUP BY country_name, show_title
