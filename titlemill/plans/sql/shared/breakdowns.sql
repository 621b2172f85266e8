-- Figures for each value of type, rating, country and director, ranked within that column.
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY n DESC, label NULLS FIRST)::INT AS position,
    (2000 * n + sum(n) OVER (PARTITION BY facet)) // (2 * sum(n) OVER (PARTITION BY facet)) / 10 AS pct_1,
    (20000 * n + sum(n) OVER (PARTITION BY facet)) // (2 * sum(n) OVER (PARTITION BY facet)) / 100 AS pct_2
FROM (
    SELECT facet, label, count(*) AS n,
        count(*) FILTER (type = 'Movie') AS films, count(*) FILTER (type = 'TV Show') AS series,
        string_agg(DISTINCT type, ',' ORDER BY type) AS types,
        min(release_year) AS earliest, max(release_year) AS latest
    FROM (
        SELECT *, unnest(['type', 'rating', 'country', 'director']) AS facet,
            unnest([type, rating, country, director]) AS label
        FROM titles
    )
    WHERE facet IN ('type', 'rating') OR label NOT IN ('', 'Not Available')
    GROUP BY ALL
)
