WITH usual AS (
    SELECT director, country, count(*) AS support FROM titles
    WHERE director NOT IN ('', 'Not Available') AND country NOT IN ('', 'Not Available')
    GROUP BY director, country
    QUALIFY row_number() OVER (PARTITION BY director ORDER BY support DESC, country) = 1
)
SELECT show_id, coalesce(usual.country, 'Not Available') AS country, coalesce(support, 0) AS support
FROM titles LEFT JOIN usual USING (director)
WHERE titles.country IN ('', 'Not Available')
