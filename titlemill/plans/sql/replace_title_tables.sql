SELECT unnest(['titles'] || CASE type WHEN 'Movie' THEN ['movies'] WHEN 'TV Show' THEN ['tv_shows'] ELSE [] END)
    AS table_name, show_id, type, title, rating, date_added
FROM titles
