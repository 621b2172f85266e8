-- The earliest row of each id in an export.
SELECT * FROM SOURCE QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY show_id)
