SELECT ano_eleicao, sq_candidato, nr_turno, sum(votes)::BIGINT AS votes, count(*) AS zones,
    max(published_at) AS updated_at
FROM {{current_results}}
GROUP BY ALL
