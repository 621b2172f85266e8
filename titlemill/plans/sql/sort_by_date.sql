SELECT row_number() OVER (ORDER BY date_added NULLS FIRST, show_id NULLS FIRST) - 1 AS row_index,
    show_id, title, date_added
FROM titles
