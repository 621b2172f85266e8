SELECT show_id, source, line_seq AS source_seq, count(*) OVER (PARTITION BY show_id) AS records,
    type, title, rating, date_added
FROM cleaned_of_mixed_records
QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY source_rank, line_seq) = 1
