WITH sightings AS (
    SELECT show_id, entry,
        time_bucket(INTERVAL 7 DAY, changed_at::DATE, DATE '1970-01-01') - unnest([0, 7, 14, 21]) AS window_start
    FROM mentions_of_nulled_of_messages
    WHERE field = 'listed_in' AND entry NOT IN ('', 'Not Available') AND show_id IS NOT NULL AND changed_at IS NOT NULL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT show_id) DESC, entry)::INT AS position,
    entry AS genre, count(DISTINCT show_id) AS titles
FROM sightings GROUP BY window_start, entry
QUALIFY position <= 5
