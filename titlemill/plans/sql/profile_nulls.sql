SELECT column_name, non_null_count, null_count, null_pct FROM raw_columns
