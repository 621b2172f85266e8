SELECT * RENAME (dataset AS chart) FROM panel_points
WHERE dataset NOT IN ('top_directors', 'top_genres') AND series <> 'Total'
