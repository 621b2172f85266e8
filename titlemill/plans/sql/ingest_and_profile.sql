SELECT unnest(['total_rows', 'total_columns', 'duplicate_rows', 'movies_count', 'tvshows_count']) AS metric,
    'table' AS subject, unnest([total_rows, 12, duplicate_rows, movies_count, tvshows_count])::DOUBLE AS value
FROM raw_totals
UNION ALL
SELECT unnest(['min', 'max', 'mean']), 'release_year', unnest(["min", "max", mean]) FROM raw_totals
UNION ALL
SELECT unnest(['non_null_count', 'null_count', 'unknown_count', 'null_pct', 'distinct_count']), column_name,
    unnest([non_null_count, null_count, unknown_count, null_pct, distinct_count])
FROM raw_columns
UNION ALL
SELECT column_name || '_count', cell, count(*) FROM cells_of_raw_titles
WHERE column_name IN ('type', 'rating') AND cell IS NOT NULL GROUP BY ALL
