WITH years AS (
    SELECT nr_titulo, ano_eleicao, min(party) AS party, bool_or(won) AS won
    FROM {{clean_candidates}}
    WHERE nr_titulo IS NOT NULL AND party NOT IN ('', '#NULO#')
    GROUP BY ALL
)
SELECT
    nr_titulo, ano_eleicao, lag(ano_eleicao) OVER career AS previous_year, lag(party) OVER career AS from_party,
    party AS to_party, lag(won) OVER career AS won_before, won AS won_after
FROM years
WINDOW career AS (PARTITION BY nr_titulo ORDER BY ano_eleicao)
QUALIFY from_party <> to_party
