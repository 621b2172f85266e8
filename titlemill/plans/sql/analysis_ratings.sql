SELECT label AS rating, n AS count, pct_2 AS pct FROM breakdowns WHERE facet = 'rating'
