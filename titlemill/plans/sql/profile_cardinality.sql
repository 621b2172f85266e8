SELECT column_name, distinct_count FROM raw_columns
