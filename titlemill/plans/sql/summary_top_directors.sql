SELECT label AS director, n AS titles_directed FROM summary_rows WHERE table_name = 'summary_top_directors'
