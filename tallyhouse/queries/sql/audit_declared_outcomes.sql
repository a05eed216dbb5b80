SELECT
    year, cargo, unit, turno, count(*) AS candidates, count(*) FILTER (won) AS declared,
    min(votes) FILTER (won) - max(votes) FILTER (NOT won) AS lead_votes,
    CASE WHEN declared = 0 THEN 'undeclared' WHEN lead_votes < 0 THEN 'contradicted'
        WHEN lead_votes = 0 THEN 'tied' ELSE 'consistent' END AS status
FROM {{race_entries}}
GROUP BY year, cargo, unit, turno
QUALIFY turno = max(turno) OVER (PARTITION BY year, cargo, unit)
