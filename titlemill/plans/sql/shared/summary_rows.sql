-- The rows that the five summary tables keep, with their rank.
SELECT if(summary = 'director', 'summary_top_directors', 'summary_by_' || summary) AS table_name, label, n,
    row_number() OVER (PARTITION BY summary ORDER BY n DESC, label)::INT AS position
FROM counts_of_titles
QUALIFY position <= 20 OR summary IN ('year', 'rating')
