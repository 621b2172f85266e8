SELECT show_id, release_year, content_age FROM titles
