WITH results AS (
    SELECT DISTINCT ON (ano_eleicao, sq_candidato, cd_municipio, nr_zona) *
    FROM {{clean_votes}}
    WHERE has_key AND office = 'PRESIDENTE' AND nr_turno = 1 AND party NOT IN ('', '#NULO#')
    ORDER BY published_at DESC, votes DESC, party
), shares AS (
    SELECT cd_municipio, ano_eleicao, party, sum(votes) / sum(sum(votes)) OVER election AS share
    FROM results
    GROUP BY cd_municipio, ano_eleicao, party
    WINDOW election AS (PARTITION BY cd_municipio, ano_eleicao)
    QUALIFY sum(sum(votes)) OVER election > 0
), earlier AS (
    SELECT cd_municipio, ano_eleicao + 4 AS ano_eleicao, party, share FROM shares
)
SELECT
    cd_municipio, ano_eleicao, party, coalesce(shares.share, 0) AS share, coalesce(earlier.share, 0) AS previous_share,
    coalesce(shares.share, 0) - coalesce(earlier.share, 0) AS swing
FROM shares
FULL JOIN earlier USING (cd_municipio, ano_eleicao, party)
SEMI JOIN (SELECT cd_municipio, ano_eleicao FROM shares INTERSECT SELECT cd_municipio, ano_eleicao FROM earlier)
    USING (cd_municipio, ano_eleicao)
