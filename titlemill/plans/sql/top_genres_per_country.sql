WITH sized AS (SELECT *, count(*) OVER (PARTITION BY field, entry) AS n FROM links)
SELECT countries.entry AS country,
    row_number() OVER (PARTITION BY countries.entry ORDER BY count(*) DESC, genres.entry)::INT AS position,
    genres.entry AS genre, count(*) AS titles,
    (count(*) / countries.n) / (genres.n / (SELECT count(*) FROM titles)) AS lift
FROM sized AS countries JOIN sized AS genres USING (ingest_seq)
WHERE countries.field = 'country' AND genres.field = 'listed_in'
GROUP BY countries.entry, countries.n, genres.entry, genres.n
QUALIFY position <= 3
