SELECT show_id, date_added, added_year, added_month, added_month_name FROM titles
