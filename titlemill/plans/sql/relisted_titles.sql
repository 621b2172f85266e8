SELECT show_id, arg_min(show_id, ingest_seq) OVER same_work AS first_show_id, count(*) OVER same_work AS listings
FROM (
    SELECT *, trim(regexp_replace(lower(title), '[\pZ\t-\r\x85]+', ' ', 'g')) AS name FROM first_of_nulled_of_raw_titles
)
WHERE show_id IS NOT NULL AND type IS NOT NULL AND release_year IS NOT NULL AND name <> ''
WINDOW same_work AS (PARTITION BY name, type, release_year)
QUALIFY listings > 1
