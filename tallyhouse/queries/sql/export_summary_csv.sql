SELECT
    candidate_label, row_number() OVER (ORDER BY num_years DESC, total_votes DESC, candidate_label) AS line_no,
    total_votes, num_years, years_list, possible_reelection
FROM {{reelection_summary}}
