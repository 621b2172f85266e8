SELECT column_name, unknown_count FROM raw_columns
