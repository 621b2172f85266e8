WITH result_rows (statement_no, n) AS (
    SELECT unnest([1, 11]), count(*) FROM titles
    UNION ALL SELECT 2, n FROM breakdowns WHERE facet = 'type'
    UNION ALL SELECT 3, n FROM breakdowns WHERE facet = 'country' AND position <= 10
    UNION ALL SELECT unnest([4, 12]), unnest([n, identified]) FROM years
    UNION ALL SELECT 5, n FROM breakdowns WHERE facet = 'rating'
    UNION ALL SELECT 6, n FROM breakdowns WHERE facet = 'director' AND position <= 15
    UNION ALL SELECT 7, count(*) FROM titles WHERE date_added IS NOT NULL GROUP BY added_month
    UNION ALL SELECT 8, count(*) FROM titles GROUP BY type, duration_category
    UNION ALL SELECT 9, n FROM breakdowns WHERE facet = 'type'
    UNION ALL (SELECT 10, count(*) FROM titles GROUP BY release_year ORDER BY 2 DESC LIMIT 10)
)
SELECT statement_no::INT AS statement_no, count(n) AS row_count,
    if(statement_no = 9, NULL, coalesce(sum(n), 0))::BIGINT AS titles_counted
FROM range(1, 13) AS script (statement_no) LEFT JOIN result_rows USING (statement_no)
GROUP BY script.statement_no
