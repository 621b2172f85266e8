SELECT label AS rating, n AS total, pct_1 AS pct FROM breakdowns WHERE facet = 'rating'
