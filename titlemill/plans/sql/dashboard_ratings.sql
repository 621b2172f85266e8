SELECT label AS rating, n AS count FROM breakdowns WHERE facet = 'rating' AND position <= 10
