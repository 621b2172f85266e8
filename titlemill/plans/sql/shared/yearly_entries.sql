-- The dated titles per list entry and added year.
SELECT field, entry, added_year, count(*) AS n FROM links WHERE added_year IS NOT NULL GROUP BY ALL
