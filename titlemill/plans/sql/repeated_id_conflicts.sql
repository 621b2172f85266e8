WITH ids AS (
    SELECT show_id, min(ingest_seq) AS kept_seq, count(*) - 1 AS dropped_rows,
        count(DISTINCT (
            type, title, director, "cast", country, DateAdded, release_year, rating, duration, listed_in, description
        )) AS versions
    FROM nulled_of_raw_titles GROUP BY show_id HAVING count(*) > 1
), conflicts AS (
    SELECT min(ingest_seq) AS kept_seq, column_name, position
    FROM cells_of_nulled_of_raw_titles JOIN nulled_of_raw_titles USING (ingest_seq)
    GROUP BY show_id, column_name, position HAVING count(DISTINCT [cell]) > 1
)
SELECT ids.*, coalesce(string_agg(column_name, ',' ORDER BY position), '') AS conflicting_columns
FROM ids LEFT JOIN conflicts USING (kept_seq)
GROUP BY ALL
