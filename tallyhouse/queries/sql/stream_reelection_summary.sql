SELECT
    regexp_replace(nome, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS candidate_label,
    sum(votos)::BIGINT AS total_votes,
    count(DISTINCT ano) AS num_years,
    array_to_string(list_sort(list(DISTINCT ano)), ',') AS years_list,
    count(DISTINCT ano) > 1 AS possible_reelection
FROM {{stacked_records}}
WHERE candidate_label <> ''
GROUP BY 1
