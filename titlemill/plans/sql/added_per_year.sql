SELECT added_year, n AS total_added, films AS movies_added, series AS shows_added FROM years
