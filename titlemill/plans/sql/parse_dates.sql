SELECT ingest_seq, DateAdded AS date_text, date_added FROM cleaned_of_raw_titles
