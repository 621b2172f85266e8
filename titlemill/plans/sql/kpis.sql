SELECT * EXCLUDE (age_0)
    RENAME (earliest AS oldest_release_year, latest AS newest_release_year, age_1 AS avg_content_age)
FROM headline
