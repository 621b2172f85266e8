SELECT table_name, label, n AS titles FROM summary_rows
