WITH shares AS (
    SELECT column_name, cell,
        count(*) FILTER (NOT is_current) / (SELECT count(*) FROM prior_titles) AS old,
        count(*) FILTER (is_current) / (SELECT count(*) FROM raw_titles) AS new
    FROM (SELECT *, false AS is_current FROM cells_of_prior_titles UNION ALL SELECT *, true FROM cells_of_raw_titles)
    GROUP BY column_name, cell
)
SELECT column_name,
    sum(if(cell <> 'Unknown', 0, old)) AS prior_missing_share,
    sum(if(cell <> 'Unknown', 0, new)) AS current_missing_share,
    count(cell) FILTER (old = 0) AS new_values, count(cell) FILTER (new = 0) AS lost_values,
    sum(abs(old - new)) / 2 AS distance
FROM column_names LEFT JOIN shares USING (column_name)
GROUP BY column_name
