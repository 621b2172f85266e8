SELECT label AS country, n AS content_count FROM summary_rows WHERE table_name = 'summary_by_country'
