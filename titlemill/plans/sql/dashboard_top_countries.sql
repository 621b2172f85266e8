SELECT label AS country, n AS total FROM breakdowns WHERE facet = 'country' AND position <= 10
