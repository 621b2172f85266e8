SELECT movies_count, tvshows_count FROM raw_totals
