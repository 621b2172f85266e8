-- The usable lines of the CSV files as one export.
SELECT * RENAME (line_seq AS ingest_seq) FROM records_of_csv_fields WHERE status = 'ok'
