SELECT show_id, director, date_added, row_number() OVER timeline AS title_no,
    (date_added - lag(date_added) OVER timeline)::INT AS days_since_previous,
    count(*) OVER (PARTITION BY director) AS director_titles
FROM titles
WHERE date_added IS NOT NULL AND director NOT IN ('', 'Not Available')
WINDOW timeline AS (PARTITION BY director ORDER BY date_added, show_id NULLS FIRST)
