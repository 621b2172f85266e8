SELECT show_id, message_id, received_at, type, title, messages
FROM first_messages ANTI JOIN raw_titles USING (show_id)
WHERE show_id IS NOT NULL
