-- Each result's latest count.
SELECT DISTINCT ON (ano_eleicao, sq_candidato, nr_turno, cd_municipio, nr_zona)
    ano_eleicao, sq_candidato, nr_turno, cd_municipio, nr_zona, published_at, votes
FROM {{clean_votes}}
WHERE has_key
ORDER BY published_at DESC, votes DESC
