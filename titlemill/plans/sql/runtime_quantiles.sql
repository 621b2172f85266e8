SELECT entry AS genre, count(*) AS films,
    list(minutes ORDER BY minutes)[(count(*) + 9) // 10] AS p10_minutes,
    list(minutes ORDER BY minutes)[(count(*) + 1) // 2] AS p50_minutes,
    list(minutes ORDER BY minutes)[(9 * count(*) + 9) // 10] AS p90_minutes
FROM (
    SELECT *, try_cast(regexp_extract(duration, '^[\pZ\t-\r\x85]*([+-]?\d+)([\pZ\t-\r\x85]|$)', 1) AS INT) AS minutes
    FROM links
)
WHERE field = 'listed_in' AND type = 'Movie' AND minutes BETWEEN 1 AND 999
GROUP BY entry
