SELECT show_id, field, row_number() OVER (PARTITION BY ingest_seq, field ORDER BY place)::INT AS position, entry
FROM links
