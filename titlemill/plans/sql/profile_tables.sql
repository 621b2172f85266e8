WITH as_text AS (
    SELECT 'lineitem' AS table_name, to_json(lineitem) AS record FROM lineitem
    UNION ALL SELECT 'events', to_json(events) FROM events
    UNION ALL SELECT 'documents', to_json(documents) FROM documents
), sizes AS (
    SELECT table_name, count(*) AS total_rows,
        count(*) - count(DISTINCT replace(replace(record, '":NaN', '":null'), '":-0.0,', '":0.0,')) AS duplicate_rows
    FROM as_text GROUP BY table_name
), all_cells AS (
    SELECT table_name, column_name,
        CASE WHEN cell = '-0.0' THEN '0.0' WHEN cell NOT IN ('null', 'NaN') THEN cell END AS cell
    FROM (
        SELECT table_name, unnest(json_keys(record)) AS column_name, unnest(record -> '$.*')::TEXT AS cell FROM as_text
    )
)
SELECT table_name, column_name, total_rows, duplicate_rows, total_rows - count(cell) AS null_count,
    (2000 * null_count + total_rows) // (2 * total_rows) / 10 AS null_pct,
    count(*) FILTER (cell = '"Unknown"') AS unknown_count, count(DISTINCT cell) AS distinct_count
FROM all_cells JOIN sizes USING (table_name)
GROUP BY table_name, column_name, total_rows, duplicate_rows
