SELECT type, rating, count(*) AS titles,
    (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100 AS pct
FROM live_titles GROUP BY type, rating
