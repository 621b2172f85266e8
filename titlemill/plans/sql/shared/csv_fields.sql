-- Each CSV line below a header, with its fields by name or the reason it has none.
SELECT line_seq, file_name,
    CASE
        WHEN NOT usable THEN 'bad_header'
        WHEN line_text || ',' NOT SIMILAR TO '(("([^"]|"")*"|[^",]*),)+' OR len(fields) <> len(names) THEN 'malformed'
    END AS rejection,
    list_transform(
        ['show_id', 'type', 'title', 'director', 'cast', 'country', 'date_added', 'release_year', 'rating',
            'duration', 'listed_in', 'description'],
        lambda name:
            nullif(replace(regexp_replace(fields[list_position(names, name)], '^"|"$', '', 'g'), '""', '"'), '')
    ) AS texts
FROM (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM title_csv_lines QUALIFY line_seq > min(line_seq) OVER (PARTITION BY file_name)
) JOIN (
    SELECT file_name, usable, list(column_name ORDER BY position) AS names FROM header_fields GROUP BY ALL
) USING (file_name)
