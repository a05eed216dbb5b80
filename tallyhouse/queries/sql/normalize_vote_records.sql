SELECT
    ano_eleicao AS ano, coalesce(sg_uf, '') AS uf, office AS cargo, nr_turno AS turno,
    coalesce(nm_candidato, '') AS nome, coalesce(sg_partido, '') AS partido, votes AS votos,
    coalesce(ds_sit_tot_turno, '') AS tipo_resultado
FROM {{clean_votes}}
WHERE office IN ('GOVERNADOR', 'SENADOR', 'PRESIDENTE')
