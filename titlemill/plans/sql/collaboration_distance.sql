WITH RECURSIVE people AS (
    SELECT person, count(*) AS titles FROM credits GROUP BY person
), reached (person, distance) USING KEY (person) AS (
    (SELECT person, 0 FROM people ORDER BY titles DESC, person LIMIT 1)
    UNION ALL
    SELECT DISTINCT partner, distance + 1 FROM reached JOIN collaborations USING (person)
    WHERE partner NOT IN (SELECT person FROM recurring.reached)
)
SELECT person, titles, distance FROM people LEFT JOIN reached USING (person)
