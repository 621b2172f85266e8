-- The standard business questions in Spark SQL, over the warehouse tables.
-- Ties go to the lower label. Ratios are taken in decimals, so that an exact half goes up.

-- 1. How large is the catalog?
SELECT count(*) AS total_titles FROM titles;

-- 2. How does it split into films, series and other types?
WITH counts AS (SELECT type AS content_type, count(*) AS total FROM titles GROUP BY ALL)
SELECT *, double(round(100.0 * total / (SELECT sum(total) FROM counts), 1)) AS percentage
FROM counts ORDER BY total DESC, content_type;

-- 3. Which country credits are commonest? A co-production is a credit of its own.
SELECT country, count(*) AS total_titles, count_if(type = 'Movie') AS movies, count_if(type = 'TV Show') AS tv_shows
FROM titles WHERE country NOT IN ('Not Available', '')
GROUP BY ALL ORDER BY total_titles DESC, country LIMIT 10;

-- 4. How much was added in each year?
SELECT added_year, count(*) AS total_added,
       count_if(type = 'Movie') AS movies_added, count_if(type = 'TV Show') AS shows_added
FROM titles WHERE added_year IS NOT NULL
GROUP BY ALL ORDER BY added_year;

-- 5. Which audience ratings are commonest?
WITH counts AS (SELECT rating, count AS total FROM summary_by_rating)
SELECT *, double(round(100.0 * total / (SELECT sum(total) FROM counts), 1)) AS pct
FROM counts ORDER BY total DESC, rating;

-- 6. Which director credits have most titles, and of which types?
SELECT director, count(*) AS titles_directed,
       listagg(DISTINCT type, ',') WITHIN GROUP (ORDER BY type) AS content_types
FROM titles WHERE director NOT IN ('Not Available', '')
GROUP BY director ORDER BY titles_directed DESC, director LIMIT 15;

-- 7. In which months are titles added?
SELECT added_month, added_month_name, count(*) AS total_added
FROM titles WHERE added_month IS NOT NULL
GROUP BY ALL ORDER BY added_month;

-- 8. How long are the titles of each type?
SELECT type, duration_category, count(*) AS count
FROM titles GROUP BY ALL ORDER BY type, count DESC, duration_category;

-- 9. How old is the content of each type?
SELECT type, double(round(1.0 * sum(content_age) / nullif(count(content_age), 0), 1)) AS avg_age_years,
       min(content_age) AS newest_content_age, max(content_age) AS oldest_content_age
FROM titles GROUP BY type;

-- 10. Which release years have most titles?
SELECT release_year, count(*) AS titles_released
FROM titles GROUP BY ALL ORDER BY titles_released DESC, release_year LIMIT 10;

-- 11. What are the headline figures?
SELECT count(*) AS total_titles, count_if(type = 'Movie') AS total_movies, count_if(type = 'TV Show') AS total_tv_shows,
       count(DISTINCT country) AS unique_countries, count(DISTINCT director) AS unique_directors,
       count(DISTINCT rating) AS unique_ratings,
       min(release_year) AS oldest_release_year, max(release_year) AS newest_release_year,
       double(round(1.0 * sum(content_age) / nullif(count(content_age), 0), 1)) AS avg_content_age
FROM titles;

-- 12. How did the additions change from one year to the next?
WITH years AS (
    SELECT added_year, total_content AS total_added, lag(total_content) OVER (ORDER BY added_year) AS prev_year
    FROM summary_by_year
)
SELECT *, total_added - prev_year AS yoy_growth FROM years ORDER BY added_year;
