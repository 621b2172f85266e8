SELECT 'load' AS stage, * FROM contents_of_first_of_cleaned_of_prior_titles
UNION ALL SELECT 'append', * FROM contents_of_appended
UNION ALL SELECT 'upsert', * FROM contents_of_corrected
