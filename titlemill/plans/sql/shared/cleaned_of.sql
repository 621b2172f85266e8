-- Every row of a delivery, filled and enriched. Repeated ids stay.
SELECT * EXCLUDE (day_text, amount) REPLACE (
        coalesce(director, 'Not Available') AS director, coalesce("cast", 'Not Available') AS "cast",
        coalesce(country, 'Not Available') AS country, coalesce(rating, 'Not Rated') AS rating
    ),
    year(date_added)::INT AS added_year, month(date_added)::INT AS added_month,
    monthname(date_added) AS added_month_name,
    (CASE WHEN release_year > 2025 THEN 0 ELSE 2025 - release_year END)::INT AS content_age,
    CASE
        WHEN type = 'Movie' AND amount >= 150 THEN 'Epic'
        WHEN type = 'Movie' AND amount >= 100 THEN 'Long Film'
        WHEN type = 'Movie' AND amount >= 60 THEN 'Standard'
        WHEN type = 'Movie' AND amount < 60 THEN 'Short Film'
        WHEN type = 'TV Show' AND amount >= 7 THEN 'Long-Running'
        WHEN type = 'TV Show' AND amount >= 4 THEN 'Medium Series'
        WHEN type = 'TV Show' AND amount <> 1 THEN 'Short Series'
        WHEN type = 'TV Show' AND amount = 1 THEN 'Mini-Series'
        ELSE 'Unknown'
    END AS duration_category
FROM (
    SELECT *,
        regexp_replace(DateAdded, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS day_text,
        try_cast(regexp_extract(duration, '^[\pZ\t-\r\x85]*([+-]?\d+)([\pZ\t-\r\x85]|$)', 1) AS DOUBLE) AS amount,
        (CASE
            WHEN day_text SIMILAR TO '\d{5}' THEN DATE '1899-12-30' + try_cast(day_text AS INT)
            WHEN contains(day_text, '0000') THEN NULL
            WHEN day_text SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(day_text, '%Y-%m-%d')
            WHEN day_text SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' THEN try_strptime(day_text, '%Y-%m-%d %H:%M:%S')
            WHEN day_text SIMILAR TO '[A-Za-z]+ \d\d?, \d{4}' THEN try_strptime(day_text, '%B %d, %Y')
            WHEN day_text SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(day_text, '%m/%d/%Y')
        END)::DATE AS date_added
    FROM nulled_of_SOURCE
)
