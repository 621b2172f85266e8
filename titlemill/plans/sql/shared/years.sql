-- The additions of each year.
SELECT added_year, count(*) AS n, count(show_id) AS identified,
    count(*) FILTER (type = 'Movie') AS films, count(*) FILTER (type = 'TV Show') AS series
FROM titles WHERE date_added IS NOT NULL GROUP BY ALL
