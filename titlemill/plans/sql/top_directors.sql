SELECT label AS director, n AS titles_directed, types AS content_types
FROM breakdowns WHERE facet = 'director' AND position <= 15
