SELECT label AS content_type, n AS total, pct_2 AS percentage FROM breakdowns WHERE facet = 'type'
