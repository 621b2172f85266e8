SELECT this.added_year, this.identified AS total_added, earlier.identified AS prev_year,
    this.identified - earlier.identified AS yoy_growth
FROM years AS this ASOF LEFT JOIN years AS earlier ON this.added_year > earlier.added_year
