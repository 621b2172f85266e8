SELECT column_name, cell AS value, count(*) AS count FROM cells_of_raw_titles
WHERE column_name IN ('type', 'rating') AND cell IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'duration_category', duration_category, count(*) FROM titles GROUP BY ALL
