WITH countries AS (SELECT *, count(*) OVER (PARTITION BY entry) AS n FROM links WHERE field = 'country')
SELECT a.entry AS country_a, b.entry AS country_b, count(*) AS titles, count(*) / (a.n + b.n - count(*)) AS overlap,
    min(a.release_year) AS first_release_year, max(a.release_year) AS last_release_year
FROM countries AS a JOIN countries AS b ON a.ingest_seq = b.ingest_seq AND a.entry < b.entry
GROUP BY a.entry, a.n, b.entry, b.n
