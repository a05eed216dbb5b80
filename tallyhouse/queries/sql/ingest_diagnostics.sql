WITH years AS (
    SELECT ano_eleicao AS ano, count(*) FILTER (votes > 0) AS nonzero_vote_rows
    FROM (SELECT ano_eleicao, votes FROM {{clean_votes}} UNION ALL SELECT ano_eleicao, 0 FROM candidate_records)
    GROUP BY ALL
)
SELECT
    ano, count(*) FILTER (origin = 'votes') AS vote_rows, count(*) FILTER (origin = 'candidates') AS candidate_rows,
    count(origin) AS combined_rows, count(DISTINCT partido) AS parties, count(DISTINCT nome) AS names, nonzero_vote_rows
FROM years LEFT JOIN {{stacked_records}} USING (ano)
GROUP BY ano, nonzero_vote_rows
