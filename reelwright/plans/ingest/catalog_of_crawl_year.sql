SELECT * FROM {{extract_catalog}} WHERE coalesce(release_year, first_air_year) = crawl_year
