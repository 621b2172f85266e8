SELECT person, count(*) AS titles_estimate FROM credits WHERE acts
GROUP BY person HAVING count(*) * 500 >= (SELECT count(*) FROM titles)
