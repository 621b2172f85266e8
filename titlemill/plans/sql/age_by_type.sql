SELECT type, (20 * sum(content_age) + count(content_age)) // (2 * count(content_age)) / 10 AS avg_age_years,
    min(content_age) AS newest_content_age, max(content_age) AS oldest_content_age
FROM titles GROUP BY ALL
