SELECT
    candidate_label,
    coalesce(cargo, '') AS cargo,
    sum(votes)::BIGINT AS total_votes,
    count(DISTINCT year) AS num_years,
    array_to_string(list_sort(list(DISTINCT year)), ',') AS years_list,
    count(DISTINCT year) > 1 AS possible_reelection,
    count(DISTINCT year) FILTER (won) AS years_won
FROM {{named_rows}}
GROUP BY 1, 2
