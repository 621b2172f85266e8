SELECT added_year, n AS stored_titles, identified AS total_content, films AS movies, series AS tv_shows FROM years
