SELECT label AS content_type, n AS total, pct_1 AS percentage FROM breakdowns WHERE facet = 'type'
