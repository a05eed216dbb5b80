SELECT
    ano_eleicao AS ano, coalesce(sg_uf, '') AS uf, ds_cargo AS cargo, nr_turno AS turno,
    coalesce(nm_candidato, '') AS nome, coalesce(sg_partido, '') AS partido, 0::BIGINT AS votos, '' AS tipo_resultado
FROM candidate_records
WHERE ds_cargo IN ('GOVERNADOR', 'SENADOR', 'PRESIDENTE')
