SELECT entry AS country, row_number() OVER (PARTITION BY entry ORDER BY count(*) DESC, person)::INT AS position, person,
    count(*) AS titles, count(*) FILTER (type = 'Movie') AS movies, count(*) FILTER (type = 'TV Show') AS tv_shows
FROM links JOIN credits USING (ingest_seq)
WHERE field = 'country' AND acts
GROUP BY entry, person
QUALIFY position <= 10
