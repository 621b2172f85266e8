SELECT a.person AS person_a, b.person AS person_b, count(*) AS shared_titles,
    count(*) FILTER (a.directs AND b.acts OR a.acts AND b.directs) AS directed_titles
FROM credits AS a JOIN credits AS b ON a.ingest_seq = b.ingest_seq AND a.person < b.person
GROUP BY ALL HAVING count(*) >= 2
