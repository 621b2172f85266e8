WITH attempts AS (
    SELECT unnest([1, 2, 3]) AS attempt, unnest([0, count(*), 0]) AS bad_lines
    FROM records_of_csv_fields WHERE status <> 'ok'
),
offered AS (
    SELECT 1 AS shown, * FROM contents_of_first_of_cleaned_of_prior_titles
    UNION ALL SELECT 2, * FROM contents_of_first_of_cleaned_of_csv_export
    UNION ALL SELECT 3, * FROM contents_of_titles
),
read_back AS (
    SELECT *, attempt - (bad_lines > 0)::INT AS shown,
        unnest(['titles', 'movies', 'tv_shows', 'summary_by_year', 'summary_by_country', 'summary_by_rating',
            'summary_by_genre', 'summary_top_directors']) AS table_name
    FROM attempts
)
SELECT attempt, table_name, if(bad_lines > 0, 'refused', 'published') AS outcome, bad_lines,
    if(table_name LIKE 'summary%', count(value), max(value)) AS row_count,
    coalesce(sum(value), 0)::BIGINT AS titles_counted
FROM read_back LEFT JOIN offered USING (shown, table_name)
GROUP BY attempt, table_name, bad_lines
