SELECT total_rows, duplicate_rows FROM raw_totals
