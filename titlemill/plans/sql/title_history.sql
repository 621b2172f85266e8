WITH records AS (
    SELECT *, [type, title, director, "cast", country, DateAdded, release_year::TEXT, rating, duration, listed_in,
        description] AS content
    FROM (
        SELECT * FROM first_of_nulled_of_raw_titles
        UNION ALL BY NAME SELECT * FROM nulled_of_messages WHERE changed_at IS NOT NULL
    )
    WHERE show_id IS NOT NULL
), openers AS (
    SELECT * FROM records
    QUALIFY content
        IS DISTINCT FROM lag(content) OVER (PARTITION BY show_id ORDER BY changed_at NULLS FIRST, message_id)
)
SELECT show_id, (row_number() OVER timeline)::INT AS version, message_id, changed_at AS valid_from,
    lead(changed_at) OVER timeline AS valid_to, title, rating
FROM openers
WINDOW timeline AS (PARTITION BY show_id ORDER BY changed_at NULLS FIRST, message_id)
