WITH races AS {{race_margins}}, entries AS {{race_entries}}
SELECT
    a.year, a.cargo, a.unit, a.leader AS first_leader, b.leader AS runoff_leader, a.leader <> b.leader AS reversed,
    (
        SELECT sum(CASE e.turno WHEN 2 THEN e.votes WHEN 1 THEN -e.votes END)::BIGINT
        FROM entries AS e
        WHERE e.year = a.year AND e.cargo = a.cargo AND e.unit = a.unit AND e.candidate_label = b.leader
    ) AS votes_gained,
    b.race_votes - a.race_votes AS turnout_change
FROM races AS a JOIN races AS b USING (year, cargo, unit)
WHERE a.turno = 1 AND b.turno = 2
