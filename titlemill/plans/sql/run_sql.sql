SELECT added_year, rating, count(*) AS films, films / sum(films) OVER (PARTITION BY added_year) AS share_of_year
FROM titles WHERE type = 'Movie' AND added_year >= 2015 GROUP BY added_year, rating
