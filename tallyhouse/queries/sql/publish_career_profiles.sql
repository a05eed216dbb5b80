WITH offices AS (
    SELECT candidate_label, string_agg(DISTINCT cargo, ',' ORDER BY cargo) AS offices
    FROM {{named_rows}} WHERE cargo <> '' GROUP BY ALL
), runs AS (
    SELECT candidate_label, count(*) AS runs, count(*) FILTER (won) AS wins FROM {{seat_runs}} GROUP BY ALL
), bids AS (
    SELECT candidate_label, count(*) AS bids, count(*) FILTER (reelected) AS bids_won
    FROM {{reelection_bids}} GROUP BY ALL
), best AS (
    SELECT DISTINCT ON (candidate_label)
        candidate_label, vote_share AS best_share, year AS best_year, cargo AS best_cargo, unit AS best_unit
    FROM {{candidate_vote_share}}
    WHERE turno = 1 AND vote_share IS NOT NULL
    ORDER BY vote_share DESC, year DESC, cargo, unit
)
SELECT
    summary.*, coalesce(offices.offices, '') AS offices, coalesce(runs.runs, 0) AS runs, coalesce(wins, 0) AS wins,
    coalesce(bids.bids, 0) AS bids, coalesce(bids.bids_won, 0) AS bids_won,
    bids.bids_won / bids.bids AS bid_success_rate, best_share, best_year, best_cargo, best_unit
FROM {{reelection_summary}} AS summary
LEFT JOIN offices USING (candidate_label)
LEFT JOIN runs USING (candidate_label)
LEFT JOIN bids USING (candidate_label)
LEFT JOIN best USING (candidate_label)
