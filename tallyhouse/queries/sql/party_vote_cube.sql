WITH first_round AS (
    SELECT year, coalesce(cargo, '') AS cargo, coalesce(uf, '') AS uf, coalesce(partido, '') AS partido,
        candidate_label, votes
    FROM {{named_rows}}
    WHERE turno = 1
), cells AS (
    SELECT year, cargo, uf, partido, sum(votes)::BIGINT AS votes, count(DISTINCT candidate_label) AS candidates
    FROM first_round
    GROUP BY year, CUBE (cargo, uf, partido)
)
SELECT cells.*, CASE WHEN year_votes > 0 THEN votes / year_votes END AS year_share
FROM cells JOIN (SELECT year, sum(votes) AS year_votes FROM first_round GROUP BY year) USING (year)
