WITH records AS (
    SELECT ano_eleicao, sq_candidato, upper(name) AS name, party, false AS registered FROM {{clean_votes}}
    UNION ALL
    SELECT ano_eleicao, sq_candidato, upper(name), party, true FROM {{clean_candidates}}
), known AS (
    SELECT * REPLACE (nullif(nullif(name, ''), '#NULO#') AS name, nullif(nullif(party, ''), '#NULO#') AS party)
    FROM records
    WHERE sq_candidato IS NOT NULL
)
SELECT
    ano_eleicao, sq_candidato, count(*) FILTER (NOT registered) AS vote_rows,
    count(*) FILTER (registered) AS candidate_rows,
    count(DISTINCT name) AS names, count(DISTINCT party) AS parties,
    CASE
        WHEN candidate_rows = 0 THEN 'unregistered'
        WHEN vote_rows = 0 THEN 'no_votes'
        WHEN names > 1 OR parties > 1 THEN 'conflict'
        WHEN count(name) FILTER (registered) = 0 OR count(party) FILTER (registered) = 0 THEN 'incomplete'
        ELSE 'ok'
    END AS status
FROM known
GROUP BY ano_eleicao, sq_candidato
