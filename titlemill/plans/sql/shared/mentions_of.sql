-- A table's rows, once for every trimmed entry of their four list columns.
SELECT * EXCLUDE (untrimmed), regexp_replace(untrimmed, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS entry
FROM (
    SELECT *, unnest(string_split(list_text, ',')) AS untrimmed,
        generate_subscripts(string_split(list_text, ','), 1) AS place
    FROM (
        SELECT *, unnest(['director', 'cast', 'country', 'listed_in']) AS field,
            unnest([director, "cast", country, listed_in]) AS list_text
        FROM SOURCE
    )
)
