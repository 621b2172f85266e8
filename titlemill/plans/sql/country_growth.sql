SELECT this.entry AS country, this.added_year, this.n AS titles, this.n - coalesce(earlier.n, 0) AS yoy_growth,
    (sum(this.n) OVER (PARTITION BY this.entry ORDER BY this.added_year))::BIGINT AS titles_to_date,
    (rank() OVER (PARTITION BY this.added_year ORDER BY this.n DESC))::INT AS year_rank
FROM yearly_entries AS this
LEFT JOIN yearly_entries AS earlier
    ON earlier.field = this.field AND earlier.entry = this.entry AND earlier.added_year = this.added_year - 1
WHERE this.field = 'country'
