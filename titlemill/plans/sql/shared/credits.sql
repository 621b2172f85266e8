-- Each person of a title once, with their roles.
SELECT ingest_seq, release_year, added_year, entry AS person,
    bool_or(field = 'director') AS directs, bool_or(field = 'cast') AS acts
FROM links
WHERE field IN ('director', 'cast')
GROUP BY ALL
