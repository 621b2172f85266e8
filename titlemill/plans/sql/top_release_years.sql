SELECT release_year, count(*) AS titles_released FROM titles GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10
