-- The cleaned catalog.
SELECT show_id, type, title, director, "cast", country, date_added, release_year, rating, duration, listed_in,
    description, added_year, added_month, added_month_name, content_age, duration_category
FROM first_of_cleaned_of_raw_titles
