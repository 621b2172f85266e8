WITH cells AS (
    SELECT field, entry AS spelling FROM links
    UNION ALL SELECT 'type', type FROM titles WHERE type IS NOT NULL
    UNION ALL SELECT 'rating', rating FROM titles
), spellings AS (
    SELECT field, spelling, count(*) AS titles,
        lower(nfc_normalize(trim(regexp_replace(spelling, '[\s\v\x{85}\p{Z}]+', ' ', 'g')))) AS name
    FROM cells GROUP BY field, spelling
)
SELECT field, spelling, titles,
    first_value(spelling) OVER commonest_first AS usual_spelling, max(titles) OVER commonest_first AS usual_titles
FROM spellings
WINDOW commonest_first AS (PARTITION BY field, name ORDER BY titles DESC, spelling)
QUALIFY spelling <> usual_spelling
