SELECT type, added_year, count(*) AS titles, count(*) FILTER (added_year < release_year) AS added_before_release,
    avg(gap) AS avg_lag,
    list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_lag,
    list(gap ORDER BY gap)[(9 * count(*) + 9) // 10] AS p90_lag
FROM (SELECT *, greatest(added_year - release_year, 0) AS gap FROM titles)
WHERE added_year IS NOT NULL AND release_year IS NOT NULL
GROUP BY type, added_year
