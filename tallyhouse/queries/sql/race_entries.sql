-- Each name's votes in each race.
SELECT year, cargo, unit, turno, candidate_label, sum(votes)::BIGINT AS votes, bool_or(won) AS won
FROM {{named_rows}}
WHERE cargo <> '' AND unit <> '' AND turno IS NOT NULL
GROUP BY ALL
