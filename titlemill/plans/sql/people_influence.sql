WITH RECURSIVE people AS (
    SELECT person, count(*) AS collaborators, 1 / count(*) OVER () AS even_share FROM collaborations GROUP BY person
), scores (iteration, person, score) AS (
    SELECT 0, person, even_share FROM people
    UNION ALL
    SELECT iteration + 1, partner, 0.15 * even_share + 0.85 * sum(score / collaborators)
    FROM scores JOIN people USING (person) JOIN collaborations USING (person)
    WHERE iteration < 20
    GROUP BY iteration, partner, even_share
)
SELECT person, collaborators, score FROM scores JOIN people USING (person) WHERE iteration = 20
