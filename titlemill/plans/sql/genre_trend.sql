SELECT this.entry AS genre, this.added_year, this.n AS titles, this.n / this_year.n AS share,
    coalesce(earlier.n, 0) / earlier_year.n AS prev_share
FROM yearly_entries AS this
JOIN years AS this_year ON this_year.added_year = this.added_year
LEFT JOIN years AS earlier_year ON earlier_year.added_year = this.added_year - 1
LEFT JOIN yearly_entries AS earlier
    ON earlier.field = this.field AND earlier.entry = this.entry AND earlier.added_year = this.added_year - 1
WHERE this.field = 'listed_in'
