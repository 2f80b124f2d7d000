SELECT country_name, row_number() OVER (ORDER BY country_name NULLS LAST) AS place
FROM chart_countries
GROUP BY country_name
