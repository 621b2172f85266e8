-- The points of the dashboard's six panels.
SELECT dataset, series_name AS series, position, label AS category, n AS value
FROM breakdowns JOIN (
    VALUES ('type', 'content_type', 'Count'), ('rating', 'ratings', 'Count'),
        ('country', 'top_countries', 'Titles'), ('director', 'top_directors', 'Titles')
) AS panels (facet, dataset, series_name) USING (facet)
WHERE position <= 10 OR facet = 'type'
UNION ALL
SELECT 'top_genres', 'Count', position, label, n FROM summary_rows
WHERE table_name = 'summary_by_genre' AND position <= 10
UNION ALL
SELECT 'per_year', unnest(['Movies', 'TV Shows', 'Total']), position, added_year::TEXT, unnest([films, series, n])
FROM (SELECT *, row_number() OVER (ORDER BY added_year)::INT AS position FROM years WHERE added_year >= 2008)
