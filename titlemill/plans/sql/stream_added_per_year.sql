SELECT added_year, count(*) AS total_added,
    count(*) FILTER (type = 'Movie') AS movies_added, count(*) FILTER (type = 'TV Show') AS shows_added
FROM first_messages WHERE added_year >= 2008 GROUP BY ALL
