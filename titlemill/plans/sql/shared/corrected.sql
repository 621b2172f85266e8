-- The appended catalog after each id's latest change has been applied.
SELECT * FROM (SELECT * FROM appended UNION ALL BY NAME SELECT * FROM cleaned_of_messages WHERE show_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC NULLS LAST, message_id DESC NULLS LAST) = 1
