SELECT "min", "max", mean FROM raw_totals
