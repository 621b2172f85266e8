SELECT * FROM analysis_rows
