-- Each name's runs for a seat, beside its previous one.
SELECT
    *,
    lag(year) OVER career AS previous_year,
    lag(votes) OVER career AS previous_votes,
    lag(won) OVER career AS won_before
FROM (
    SELECT candidate_label, cargo, unit, year, sum(votes)::BIGINT AS votes, bool_or(won) AS won
    FROM {{named_rows}}
    WHERE cargo <> '' AND unit <> ''
    GROUP BY ALL
)
WINDOW career AS (PARTITION BY candidate_label, cargo, unit ORDER BY year)
