SELECT
    year, cargo, unit, turno, candidate_label, votes,
    (sum(votes) OVER race)::BIGINT AS race_votes,
    CASE WHEN race_votes > 0 THEN votes / race_votes END AS vote_share,
    (rank() OVER (race ORDER BY votes DESC))::INTEGER AS place
FROM {{race_entries}}
WINDOW race AS (PARTITION BY year, cargo, unit, turno)
