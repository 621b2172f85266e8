SELECT label AS director, n AS titles_count, types AS content_types,
    earliest AS first_title_year, latest AS latest_title_year
FROM breakdowns WHERE facet = 'director' AND position <= 15
