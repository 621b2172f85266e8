-- Each name in each list of a title, once.
SELECT ingest_seq, show_id, type, rating, release_year, added_year, content_age, duration, field, entry,
    min(place) AS place
FROM mentions_of_first_of_cleaned_of_raw_titles
WHERE entry NOT IN ('', 'Not Available')
GROUP BY ALL
