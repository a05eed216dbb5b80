-- Both kinds of records as staging rows.
SELECT *, 'votes' AS origin FROM {{normalize_vote_records}}
UNION ALL
SELECT *, 'candidates' AS origin FROM {{normalize_candidate_records}}
