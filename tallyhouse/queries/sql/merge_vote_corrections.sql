SELECT
    ano_eleicao, sq_candidato, nr_turno, cd_municipio, nr_zona,
    last(v.votes ORDER BY v.published_at, v.votes) AS votes,
    max(v.published_at) AS published_at,
    count(*) AS records,
    first(v.votes ORDER BY v.published_at, v.votes) AS first_votes
FROM {{clean_votes}} AS v
WHERE has_key
GROUP BY ALL
