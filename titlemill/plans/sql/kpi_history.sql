WITH changes AS (SELECT * FROM cleaned_of_messages WHERE show_id IS NOT NULL AND changed_at IS NOT NULL),
catalogs AS (
    SELECT day, type, country, director, content_age
    FROM (SELECT DISTINCT changed_at::DATE AS day FROM changes)
    JOIN (SELECT * FROM titles UNION ALL BY NAME SELECT * FROM changes) ON coalesce(changed_at::DATE <= day, true)
    QUALIFY row_number() OVER (PARTITION BY day, show_id ORDER BY changed_at DESC NULLS LAST, message_id DESC) = 1
)
SELECT day, count(*) AS total_titles, count(*) FILTER (type = 'Movie') AS total_movies,
    count(*) FILTER (type = 'TV Show') AS total_tv_shows, count(DISTINCT country) AS unique_countries,
    count(DISTINCT director) AS unique_directors,
    (20 * sum(content_age) + count(content_age)) // (2 * nullif(count(content_age), 0)) / 10 AS avg_content_age
FROM catalogs GROUP BY day
