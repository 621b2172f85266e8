SELECT label AS country, n AS total_titles, films AS movies, series AS tv_shows
FROM breakdowns WHERE facet = 'country' AND position <= 10
