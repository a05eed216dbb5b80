WITH results AS (
    SELECT DISTINCT ON (office, ano_eleicao, sq_candidato, cd_municipio, nr_zona)
        office, ano_eleicao, sq_candidato, cd_municipio, nr_zona, votes
    FROM {{clean_votes}}
    WHERE has_key AND nr_turno = 1 AND office IN ('GOVERNADOR', 'SENADOR', 'PRESIDENTE')
    ORDER BY published_at DESC, votes DESC
), shares AS (
    SELECT * EXCLUDE (votes), votes / sum(votes) OVER ballot AS share
    FROM results
    WINDOW ballot AS (PARTITION BY office, ano_eleicao, cd_municipio, nr_zona)
    QUALIFY sum(votes) OVER ballot >= 100
), medians AS (
    SELECT office, ano_eleicao, sq_candidato, median(share) AS median_share, mad(share) AS deviation
    FROM shares
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT shares.*, median_share, 0.6745 * (share - median_share) / deviation AS score
FROM shares JOIN medians USING (office, ano_eleicao, sq_candidato)
WHERE deviation > 0 AND abs(score) > 3.5
