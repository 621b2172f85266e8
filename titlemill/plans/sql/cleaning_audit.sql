SELECT unnest(['rows_in', 'unknown_replaced', 'null_cells']) AS metric,
    unnest([max(total_rows), sum(unknown_count), sum(unknown_count + null_count)])::BIGINT AS value
FROM raw_columns
UNION ALL
SELECT 'filled_' || column_name, unknown_count + null_count FROM raw_columns
WHERE column_name IN ('director', 'cast', 'country', 'rating')
UNION ALL
SELECT unnest(['rows_out', 'rows_removed', 'null_dates']),
    unnest([count(*), (SELECT count(*) FROM raw_titles) - count(*), count(*) - count(date_added)])
FROM titles
