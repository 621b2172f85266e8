-- The earlier export's titles, and those of the current one whose ids it lacks.
SELECT * FROM (SELECT 1 AS load_no, * FROM cleaned_of_prior_titles UNION ALL SELECT 2, * FROM cleaned_of_raw_titles)
QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY load_no, ingest_seq) = 1
