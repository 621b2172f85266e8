-- The usable records of the export and of the delivered files.
SELECT 1 AS source_rank, 'export' AS source, * RENAME (ingest_seq AS line_seq) FROM raw_titles
UNION ALL BY NAME
SELECT 2 AS source_rank, 'csv' AS source, * FROM records_of_csv_fields WHERE status = 'ok'
UNION ALL BY NAME
SELECT 3 AS source_rank, 'json' AS source, * FROM records_of_json_fields WHERE status = 'ok'
