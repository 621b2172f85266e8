SELECT concat_ws(',',
        if(grouping(type) = 0, 'type', NULL), if(grouping(rating) = 0, 'rating', NULL),
        if(grouping(added_year) = 0, 'added_year', NULL)
    ) AS grouped_by,
    type, rating, added_year,
    count(*) AS titles, count(DISTINCT director) AS unique_directors, avg(content_age) AS avg_content_age
FROM titles GROUP BY CUBE (type, rating, added_year) HAVING count(*) > 0
