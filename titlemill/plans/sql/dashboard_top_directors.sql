SELECT label AS director, n AS titles FROM breakdowns WHERE facet = 'director' AND position <= 10
