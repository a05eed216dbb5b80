WITH holdings AS (
    SELECT
        ano_eleicao, sq_candidato, nr_turno, cd_municipio, nr_zona, file_name, max(votes) AS votes,
        count(*) OVER (PARTITION BY file_name) AS file_results
    FROM {{clean_votes}}
    WHERE has_key
    GROUP BY ano_eleicao, sq_candidato, nr_turno, cd_municipio, nr_zona, file_name
)
SELECT
    a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared_results,
    count(*) FILTER (a.votes <> b.votes) AS differing_results,
    sum(least(a.votes, b.votes))::BIGINT AS double_counted_votes,
    count(*) / min(least(a.file_results, b.file_results)) AS overlap
FROM holdings AS a JOIN holdings AS b USING (ano_eleicao, sq_candidato, nr_turno, cd_municipio, nr_zona)
WHERE a.file_name < b.file_name
GROUP BY 1, 2
