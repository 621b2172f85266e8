SELECT ingest_seq, show_id, min(ingest_seq) OVER alike AS first_seq, count(*) OVER alike AS copies
FROM raw_titles
WINDOW alike AS (
    PARTITION BY show_id, type, title, director, "cast", country, DateAdded, release_year, rating, duration,
        listed_in, description
)
QUALIFY ingest_seq > first_seq
