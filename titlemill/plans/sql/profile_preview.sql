SELECT * RENAME (DateAdded AS date_added) FROM raw_titles ORDER BY ingest_seq LIMIT 3
