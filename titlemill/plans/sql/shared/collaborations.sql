-- People who share a title, in both directions.
SELECT DISTINCT one.person, other.person AS partner
FROM credits AS one JOIN credits AS other USING (ingest_seq)
WHERE one.person <> other.person
