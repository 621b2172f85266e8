SELECT position, column_name, if(column_name = 'release_year', 'int', 'string') AS data_type,
    total_rows, 12 AS total_columns
FROM raw_columns
