SELECT * EXCLUDE (unique_ratings, age_0)
    RENAME (earliest AS oldest_year, latest AS newest_year, age_1 AS avg_content_age_yrs)
FROM headline
