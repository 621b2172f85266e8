-- Each JSON line, with its members by name or the reason it has none.
SELECT line_seq, file_name, if(json_type(parsed) = 'OBJECT', NULL, 'malformed') AS rejection,
    json_extract_string(parsed, ['show_id', 'type', 'title', 'director', 'cast', 'country', 'DateAdded', 'release_year',
        'rating', 'duration', 'listed_in', 'description']) AS texts
FROM (SELECT *, try_cast(line_text AS JSON) AS parsed FROM title_json_lines)
