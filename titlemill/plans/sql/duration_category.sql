SELECT show_id, type, duration, duration_category FROM titles
