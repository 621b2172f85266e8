SELECT if(type = 'Movie', 'movies', 'tv_shows') AS table_name, * FROM titles WHERE type IN ('Movie', 'TV Show')
