SELECT CASE
        WHEN coalesce(cleaned.DateAdded, '') SIMILAR TO '[\pZ\t-\r\x85]*' THEN 'missing'
        WHEN date_added IS NULL THEN 'unreadable'
        WHEN contains(cleaned.DateAdded, ':') THEN 'iso_timestamp'
        WHEN contains(cleaned.DateAdded, '-') THEN 'iso_date'
        WHEN contains(cleaned.DateAdded, ',') THEN 'month_name'
        WHEN contains(cleaned.DateAdded, '/') THEN 'month_first'
        ELSE 'serial'
    END AS form,
    count(*) AS row_count, count(DISTINCT raw_titles.DateAdded) AS distinct_texts,
    min(date_added) AS first_date, max(date_added) AS last_date
FROM cleaned_of_raw_titles AS cleaned JOIN raw_titles USING (ingest_seq)
GROUP BY form
