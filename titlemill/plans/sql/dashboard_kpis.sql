SELECT total_titles, total_movies, total_tv_shows, unique_countries, unique_directors, age_0::DOUBLE AS avg_content_age
FROM headline
