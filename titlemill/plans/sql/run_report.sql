SELECT 'summary' AS section,
    unnest(['total_records', 'total_columns', 'movies', 'tv_shows', 'first_date', 'last_date']) AS label,
    unnest([count(*), 17, count(*) FILTER (type = 'Movie'), count(*) FILTER (type = 'TV Show')]) AS value,
    unnest([NULL, NULL, NULL, NULL, min(date_added), max(date_added)]) AS day, NULL::DOUBLE AS growth_pct
FROM titles
UNION ALL
SELECT 'length_bands', duration_category, count(*), NULL, NULL FROM titles GROUP BY duration_category
UNION ALL
SELECT 'growth', this.added_year::TEXT, this.identified, NULL,
    100 * (this.identified - earlier.identified) / nullif(earlier.identified, 0)
FROM years AS this ASOF LEFT JOIN years AS earlier ON this.added_year > earlier.added_year
