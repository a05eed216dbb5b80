WITH municipalities AS (
    SELECT ano_eleicao, sq_candidato, cd_municipio, sum(votes)::BIGINT AS votes
    FROM {{current_results}}
    WHERE nr_turno = 1
    GROUP BY ALL
)
SELECT
    ano_eleicao, sq_candidato, (row_number() OVER (candidacy ORDER BY votes DESC, cd_municipio))::INTEGER AS place,
    cd_municipio, votes, votes / sum(votes) OVER candidacy AS own_share
FROM municipalities
WINDOW candidacy AS (PARTITION BY ano_eleicao, sq_candidato)
QUALIFY place <= 3 AND votes > 0
