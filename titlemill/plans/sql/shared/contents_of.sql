-- The eight warehouse tables of a cleaned catalog: the size of each title table and the rows of each summary.
SELECT unnest(['titles', 'movies', 'tv_shows']) AS table_name, NULL::TEXT AS label,
    unnest([count(*), count(*) FILTER (type = 'Movie'), count(*) FILTER (type = 'TV Show')]) AS value
FROM SOURCE
UNION ALL
SELECT if(summary = 'director', 'summary_top_directors', 'summary_by_' || summary), label, n
FROM counts_of_SOURCE
QUALIFY row_number() OVER (PARTITION BY summary ORDER BY n DESC, label) <= 20 OR summary IN ('year', 'rating')
