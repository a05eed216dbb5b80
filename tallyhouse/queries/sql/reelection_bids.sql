SELECT candidate_label, cargo, unit, year, previous_year, votes, previous_votes, won AS reelected
FROM {{seat_runs}}
WHERE won_before
