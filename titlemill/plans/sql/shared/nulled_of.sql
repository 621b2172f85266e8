-- A delivery with null in place of every Unknown.
SELECT * REPLACE (
    nullif(show_id, 'Unknown') AS show_id, nullif(type, 'Unknown') AS type, nullif(title, 'Unknown') AS title,
    nullif(director, 'Unknown') AS director, nullif("cast", 'Unknown') AS "cast", nullif(country, 'Unknown') AS country,
    nullif(DateAdded, 'Unknown') AS DateAdded, nullif(rating, 'Unknown') AS rating,
    nullif(duration, 'Unknown') AS duration, nullif(listed_in, 'Unknown') AS listed_in,
    nullif(description, 'Unknown') AS description
)
FROM SOURCE
