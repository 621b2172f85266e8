WITH edits AS (
    SELECT show_id, changed_at, message_id FROM nulled_of_messages WHERE show_id IS NOT NULL AND changed_at IS NOT NULL
), starts AS (
    SELECT show_id, changed_at AS first_change FROM edits
    QUALIFY coalesce(changed_at - INTERVAL 30 MINUTE
        > lag(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at), true)
)
SELECT edits.show_id, first_change, max(changed_at) AS last_change, count(*) AS messages,
    last(message_id ORDER BY changed_at, message_id) AS final_message_id
FROM edits ASOF JOIN starts ON edits.show_id = starts.show_id AND changed_at >= first_change
GROUP BY ALL
