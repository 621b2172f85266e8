SELECT count(*) AS total_records, 17 AS total_columns,
    count(*) FILTER (type = 'Movie') AS movies, count(*) FILTER (type = 'TV Show') AS tv_shows,
    min(date_added) AS first_date, max(date_added) AS last_date
FROM titles
