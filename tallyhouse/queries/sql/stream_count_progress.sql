SELECT
    coalesce(sg_uf, '') AS sg_uf, date_trunc('hour', published_at) AS window_start, count(*) AS records,
    count(DISTINCT (cd_municipio, nr_zona)) FILTER (cd_municipio IS NOT NULL AND nr_zona IS NOT NULL) AS zones,
    sum(votes)::BIGINT AS votes
FROM {{clean_votes}}
GROUP BY 1, 2
