SELECT table_name, row_count, 0::BIGINT AS faulty_rows FROM table_sizes
