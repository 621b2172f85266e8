SELECT coalesce(old.show_id, new.show_id) AS show_id,
    CASE WHEN old.ingest_seq IS NULL THEN 'added'
        WHEN new.ingest_seq IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(',',
        if(old.type IS DISTINCT FROM new.type, 'type', NULL),
        if(old.title IS DISTINCT FROM new.title, 'title', NULL),
        if(old.director <> new.director, 'director', NULL),
        if(old."cast" <> new."cast", 'cast', NULL),
        if(old.country <> new.country, 'country', NULL),
        if(old.date_added IS DISTINCT FROM new.date_added, 'date_added', NULL),
        if(old.release_year IS DISTINCT FROM new.release_year, 'release_year', NULL),
        if(old.rating <> new.rating, 'rating', NULL),
        if(old.duration IS DISTINCT FROM new.duration, 'duration', NULL),
        if(old.listed_in IS DISTINCT FROM new.listed_in, 'listed_in', NULL),
        if(old.description IS DISTINCT FROM new.description, 'description', NULL)
    ) END AS changed_columns
FROM first_of_cleaned_of_prior_titles AS old
FULL JOIN first_of_cleaned_of_raw_titles AS new ON old.show_id IS NOT DISTINCT FROM new.show_id
WHERE changed_columns IS DISTINCT FROM ''
