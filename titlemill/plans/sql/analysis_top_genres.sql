SELECT label AS genre, n AS count FROM summary_rows WHERE table_name = 'summary_by_genre' AND position <= 15
