SELECT file_name, count(*) AS lines, count(*) FILTER (status = 'ok') AS accepted,
    count(*) FILTER (status = 'malformed') AS malformed, count(*) FILTER (status = 'bad_year') AS bad_year,
    count(DISTINCT show_id) FILTER (show_id <> 'Unknown') AS distinct_ids
FROM records_of_json_fields GROUP BY file_name
