SELECT line_no::INTEGER AS place, candidate_label, total_votes, num_years, years_list
FROM {{export_summary_csv}}
WHERE line_no <= 10
