-- The profile of each raw column.
SELECT column_name, position, count(ingest_seq) AS total_rows, count(cell) AS non_null_count,
    total_rows - count(cell) AS null_count, count(*) FILTER (cell = 'Unknown') AS unknown_count,
    (2000 * null_count + total_rows) // nullif(2 * total_rows, 0) / 10 AS null_pct,
    count(DISTINCT cell) AS distinct_count
FROM column_names LEFT JOIN cells_of_raw_titles USING (column_name, position)
GROUP BY column_name, position
