-- The fields of each CSV file's first line.
SELECT *, NOT bool_or(collides) OVER file AND count(*) FILTER (column_name IN (
        'show_id', 'type', 'title', 'director', 'cast', 'country', 'date_added', 'release_year', 'rating',
        'duration', 'listed_in', 'description'
    )) OVER file = 12 AS usable
FROM (
    SELECT *, count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides
    FROM (
        SELECT *, replace(lower(regexp_replace(
            regexp_replace(raw_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '([a-z])([A-Z])', '\1_\2', 'g'
        )), ' ', '_') AS column_name
        FROM (
            SELECT file_name, generate_subscripts(names, 1)::INT AS position, unnest(names) AS raw_name
            FROM (
                SELECT file_name,
                    string_split(translate(arg_min(line_text, line_seq), chr(65279) || '"', ''), ',') AS names
                FROM title_csv_lines GROUP BY file_name
            )
        )
    )
)
WINDOW file AS (PARTITION BY file_name)
