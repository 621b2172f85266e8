SELECT * FROM live_titles
