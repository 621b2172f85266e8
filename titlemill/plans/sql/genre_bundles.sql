WITH RECURSIVE listed AS (
    SELECT ingest_seq, entry, count(DISTINCT ingest_seq) OVER () AS total,
        count(*) OVER (PARTITION BY entry) / total AS own
    FROM links WHERE field = 'listed_in'
), subsets (ingest_seq, genres, genre_count, highest, total, by_chance) AS (
    SELECT ingest_seq, entry, 1, entry, total, own FROM listed
    UNION ALL
    SELECT ingest_seq, genres || ',' || entry, genre_count + 1, entry, total, by_chance * own
    FROM subsets JOIN listed USING (ingest_seq, total) WHERE entry > highest
)
SELECT genres, genre_count, count(*) AS titles, count(*) / total / min(by_chance) AS lift
FROM subsets WHERE genre_count > 1
GROUP BY genres, genre_count, total
HAVING count(*) >= 2 AND count(*) * 500 >= total
