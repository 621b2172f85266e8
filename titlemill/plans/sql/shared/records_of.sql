-- Delivered lines with their status and the twelve raw columns.
SELECT line_seq, file_name, status, kept[1] AS show_id, kept[2] AS type, kept[3] AS title, kept[4] AS director,
    kept[5] AS "cast", kept[6] AS country, kept[7] AS DateAdded, try_cast(kept[8] AS INT) AS release_year,
    kept[9] AS rating, kept[10] AS duration, kept[11] AS listed_in, kept[12] AS description
FROM (
    SELECT *, coalesce(rejection, if(texts[8] NOT SIMILAR TO 'Unknown|\d{1,9}', 'bad_year', 'ok')) AS status,
        if(status = 'ok', texts, NULL) AS kept
    FROM SOURCE
)
