-- The message of each id that arrived first, cleaned.
SELECT *, count(*) OVER (PARTITION BY show_id) AS messages
FROM cleaned_of_messages
QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY received_at, message_id) = 1
