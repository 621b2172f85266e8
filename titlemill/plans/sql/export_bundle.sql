SELECT dataset, column_count, count(position) AS row_count
FROM (
    VALUES ('KPI_Summary', 8), ('Content_Type', 3), ('Top_Countries', 4), ('Content_Per_Year', 4), ('Ratings', 3),
        ('Top_Directors', 5), ('Top_Genres', 2), ('Monthly_Additions', 3), ('Duration_Categories', 3)
) AS bundle (dataset, column_count)
LEFT JOIN analysis_rows USING (dataset)
GROUP BY ALL
