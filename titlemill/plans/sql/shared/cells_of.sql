-- The twelve raw cells of every row, as text.
SELECT ingest_seq,
    unnest(['show_id', 'type', 'title', 'director', 'cast', 'country', 'DateAdded', 'release_year', 'rating',
        'duration', 'listed_in', 'description']) AS column_name,
    unnest([show_id, type, title, director, "cast", country, DateAdded, release_year::TEXT, rating,
        duration, listed_in, description]) AS cell,
    unnest(range(1, 13))::INT AS position
FROM SOURCE
