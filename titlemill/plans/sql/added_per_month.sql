SELECT added_month, added_month_name, count(*) AS total_added FROM titles WHERE date_added IS NOT NULL GROUP BY ALL
