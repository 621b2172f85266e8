SELECT *, if(position = 6, value || ' yrs', format('{:,}', value)) AS display
FROM (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
        unnest(['Total Titles', 'Total Movies', 'Total TV Shows', 'Countries', 'Directors',
            'Avg Content Age']) AS label,
        unnest([total_titles, total_movies, total_tv_shows, unique_countries, unique_directors, age_0]) AS value
    FROM headline
)
