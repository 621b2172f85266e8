WITH RECURSIVE named (person, group_name) USING KEY (person) AS (
    SELECT DISTINCT person, person FROM credits
    UNION ALL
    SELECT partner, min(named.group_name)
    FROM named JOIN collaborations USING (person) JOIN recurring.named AS so_far ON so_far.person = partner
    WHERE named.group_name < so_far.group_name
    GROUP BY partner
), sizes AS (
    SELECT group_name, count(DISTINCT person) AS group_people, count(DISTINCT ingest_seq) AS group_titles
    FROM named JOIN credits USING (person) GROUP BY group_name
)
SELECT person, group_name, group_people, group_titles FROM named JOIN sizes USING (group_name)
