SELECT added_year, films AS movies, series AS tv_shows, n AS total FROM years WHERE added_year >= 2008
