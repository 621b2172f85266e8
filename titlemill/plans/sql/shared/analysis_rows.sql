-- The rows of the nine exported analyses.
SELECT 'KPI_Summary' AS dataset, 1 AS position, NULL::TEXT AS label, count(*) AS titles, NULL::DOUBLE AS pct FROM titles
UNION ALL
SELECT dataset, position, label, n, if(top IS NULL, pct_2, NULL)
FROM breakdowns JOIN (
    VALUES ('type', 'Content_Type', NULL), ('rating', 'Ratings', NULL),
        ('country', 'Top_Countries', 10), ('director', 'Top_Directors', 15)
) AS exported (facet, dataset, top) USING (facet)
WHERE top IS NULL OR position <= top
UNION ALL
SELECT 'Top_Genres', position, label, n, NULL FROM summary_rows WHERE table_name = 'summary_by_genre' AND position <= 15
UNION ALL
SELECT 'Content_Per_Year', row_number() OVER (ORDER BY added_year)::INT, added_year::TEXT, n, NULL
FROM years WHERE added_year >= 2008
UNION ALL
SELECT 'Monthly_Additions', row_number() OVER (ORDER BY added_month)::INT, added_month_name, count(*), NULL
FROM titles WHERE date_added IS NOT NULL GROUP BY added_month, added_month_name
UNION ALL
SELECT 'Duration_Categories', row_number() OVER (ORDER BY type NULLS FIRST, count(*) DESC, duration_category)::INT,
    duration_category, count(*), NULL
FROM titles GROUP BY type, duration_category
