SELECT * RENAME (DateAdded AS date_added) FROM first_of_nulled_of_raw_titles
