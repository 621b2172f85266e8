SELECT show_id, source, ingest_seq, type, title, rating, date_added
FROM (
    SELECT 1 AS load_no, 'prior_titles' AS source, * FROM cleaned_of_prior_titles
    UNION ALL SELECT 2, 'raw_titles', * FROM cleaned_of_raw_titles
)
QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY load_no, ingest_seq) = 1
