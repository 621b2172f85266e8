SELECT ingest_seq, show_id, type, title, director, "cast", country, DateAdded AS date_added, release_year, rating,
    duration, listed_in, description
FROM cleaned_of_raw_titles
