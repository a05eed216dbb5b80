SELECT *, lag(year) OVER career AS previous_year, votos - lag(votos) OVER career AS vote_change
FROM (SELECT candidate_label, year, sum(votes)::BIGINT AS votos FROM {{named_rows}} GROUP BY ALL)
WINDOW career AS (PARTITION BY candidate_label ORDER BY year)
