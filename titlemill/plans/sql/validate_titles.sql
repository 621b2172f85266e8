SELECT ingest_seq,
    concat_ws(',',
        if(show_id SIMILAR TO 's\d+', NULL, 'bad_id'),
        if(ingest_seq > min(ingest_seq) OVER (PARTITION BY show_id), 'repeated_id', NULL),
        if(type IN ('Movie', 'TV Show'), NULL, 'bad_type'),
        if(DateAdded IS NOT NULL AND date_added IS NULL, 'bad_date', NULL),
        if(release_year > 2025, 'future_release', NULL),
        if(NOT regexp_matches(duration, '^[\pZ\t-\r\x85]*[+-]?\d+([\pZ\t-\r\x85]|$)'), 'bad_duration', NULL)
    ) AS failed_rules,
    failed_rules = '' AS accepted
FROM cleaned_of_raw_titles
