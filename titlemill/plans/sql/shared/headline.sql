-- The catalog in one row.
SELECT count(*) AS total_titles,
    count(*) FILTER (type = 'Movie') AS total_movies, count(*) FILTER (type = 'TV Show') AS total_tv_shows,
    count(DISTINCT country) AS unique_countries, count(DISTINCT director) AS unique_directors,
    count(DISTINCT rating) AS unique_ratings, min(release_year) AS earliest, max(release_year) AS latest,
    (20 * sum(content_age) + count(content_age)) // (2 * count(content_age)) / 10 AS age_1,
    ((2 * sum(content_age) + count(content_age)) // (2 * count(content_age)))::BIGINT AS age_0
FROM titles
