SELECT coalesce(given.changed_at, given.received_at)::DATE AS day, count(*) AS messages,
    count(*) - count(cleaned.show_id) AS missing_ids, count(*) - count(date_added) AS null_dates,
    sum(len(list_filter(
        [given.show_id, given.type, given.title, given.director, given."cast", given.country, given.DateAdded,
            given.rating, given.duration, given.listed_in, given.description],
        lambda cell: cell = 'Unknown'
    )))::BIGINT AS unknown_cells,
    count(*) FILTER (given.received_at - INTERVAL 1 DAY > given.changed_at) AS late_messages
FROM messages AS given JOIN cleaned_of_messages AS cleaned USING (message_id)
GROUP BY ALL
