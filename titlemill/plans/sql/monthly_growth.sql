WITH months AS (
    SELECT date_trunc('month', date_added)::DATE AS month_start, count(*) AS n FROM titles GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM months
)
SELECT month_start, coalesce(n, 0) AS added, (sum(added) OVER (ORDER BY month_start))::BIGINT AS catalog_size,
    lag(added, 12) OVER (ORDER BY month_start) AS added_year_before,
    100 * (added - added_year_before) / nullif(added_year_before, 0) AS yoy_pct
FROM calendar LEFT JOIN months USING (month_start)
