SELECT person, count(DISTINCT ingest_seq) AS titles,
    count(DISTINCT ingest_seq) FILTER (directs) AS directed, count(DISTINCT ingest_seq) FILTER (acts) AS acted,
    count(DISTINCT entry) AS genres, min(release_year) AS first_title_year, max(release_year) AS latest_title_year
FROM credits LEFT JOIN (SELECT ingest_seq, entry FROM links WHERE field = 'listed_in') USING (ingest_seq)
GROUP BY person
