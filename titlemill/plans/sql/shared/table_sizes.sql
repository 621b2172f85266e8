-- The rows of each warehouse table.
SELECT unnest(['titles', 'movies', 'tv_shows']) AS table_name,
    unnest([total_titles, total_movies, total_tv_shows]) AS row_count
FROM headline
UNION ALL
SELECT table_name, count(n)
FROM unnest(['summary_by_year', 'summary_by_country', 'summary_by_rating', 'summary_by_genre', 'summary_top_directors'])
    AS stored (table_name)
LEFT JOIN summary_rows USING (table_name)
GROUP BY table_name
