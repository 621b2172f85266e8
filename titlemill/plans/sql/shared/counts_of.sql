-- The complete counts behind the five summaries of a cleaned catalog.
SELECT 'year' AS summary, added_year::TEXT AS label, count(show_id) AS n
FROM SOURCE WHERE added_year IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'rating', rating, count(*) FROM SOURCE GROUP BY ALL
UNION ALL
SELECT 'director', director, count(*) FROM SOURCE WHERE director <> 'Not Available' GROUP BY ALL
UNION ALL
SELECT 'genre', entry, count(*) FROM mentions_of_SOURCE WHERE field = 'listed_in' GROUP BY ALL
UNION ALL
SELECT 'country', entry, count(*) FROM mentions_of_SOURCE
WHERE field = 'country' AND entry NOT IN ('', 'Not Available') GROUP BY ALL
