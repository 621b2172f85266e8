SELECT label AS type, n AS count FROM breakdowns WHERE facet = 'type'
