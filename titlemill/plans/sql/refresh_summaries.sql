SELECT summary, label, coalesce(old.n, 0) AS count_before, coalesce(new.n, 0) AS count_after
FROM counts_of_first_of_cleaned_of_prior_titles AS old FULL JOIN counts_of_titles AS new USING (summary, label)
WHERE count_before + count_after > 0
