-- The raw export in one row.
SELECT count(*) AS total_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingest_seq) FROM raw_titles)) AS duplicate_rows,
    count(*) FILTER (type = 'Movie') AS movies_count, count(*) FILTER (type = 'TV Show') AS tvshows_count,
    min(release_year) AS "min", max(release_year) AS "max", round_even(avg(release_year), 0) AS mean
FROM raw_titles
