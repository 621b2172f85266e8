SELECT type, duration_category, count(*) AS count FROM titles GROUP BY ALL
