WITH grid AS (
    SELECT DISTINCT field, entry,
        unnest((SELECT generate_series(min(added_year), max(added_year)) FROM years)) AS added_year
    FROM yearly_entries WHERE field = 'country'
), fits AS (
    SELECT entry, sum(n)::BIGINT AS titles, (max(added_year) + 1)::INT AS forecast_year,
        if(count(*) = 1, 0, regr_slope(ln(1 + coalesce(n, 0)), added_year)) AS slope,
        avg(ln(1 + coalesce(n, 0))) AS mean_level, avg(added_year) AS mean_year
    FROM grid LEFT JOIN yearly_entries USING (field, entry, added_year)
    GROUP BY entry
)
SELECT entry AS country, titles, exp(slope) AS growth_factor, forecast_year,
    greatest(exp(mean_level + slope * (forecast_year - mean_year)) - 1, 0) AS forecast_titles
FROM fits
