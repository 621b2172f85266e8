-- The catalog after each id's latest change has been applied.
SELECT show_id,
    CASE
        WHEN message_id IS NULL THEN 'kept'
        WHEN bool_or(message_id IS NULL) OVER (PARTITION BY show_id) THEN 'updated'
        ELSE 'inserted'
    END AS action,
    message_id, type, title, rating, date_added
FROM (SELECT * FROM titles UNION ALL BY NAME SELECT * FROM cleaned_of_messages WHERE show_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC NULLS LAST, message_id DESC NULLS LAST) = 1
