WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY ingest_seq) > 1 AS shared,
        count(*) OVER (PARTITION BY entry, rating) AS rated_alike
    FROM links WHERE field = 'country'
), directors AS (
    SELECT listed.entry, count(DISTINCT links.entry) AS n
    FROM listed JOIN links USING (ingest_seq) WHERE links.field = 'director' GROUP BY ALL
)
SELECT entry AS country, count(*) AS titles,
    count(*) FILTER (type = 'Movie') AS movies, count(*) FILTER (type = 'TV Show') AS tv_shows,
    count(*) FILTER (shared) AS coproductions, coalesce(max(n), 0) AS unique_directors,
    (20 * sum(content_age) + count(content_age)) // (2 * count(content_age)) / 10 AS avg_content_age,
    first(rating ORDER BY rated_alike DESC, rating) AS top_rating
FROM listed LEFT JOIN directors USING (entry)
GROUP BY entry
