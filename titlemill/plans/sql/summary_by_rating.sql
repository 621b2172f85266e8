SELECT label AS rating, n AS count FROM summary_rows WHERE table_name = 'summary_by_rating'
