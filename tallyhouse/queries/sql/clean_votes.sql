-- Vote records with their office, party, name and votes cleaned.
SELECT
    *,
    upper(regexp_replace(ds_cargo, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS office,
    upper(regexp_replace(sg_partido, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS party,
    regexp_replace(nm_candidato, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name,
    coalesce(TRY_CAST(regexp_replace(qt_votos, '[^0-9]', '', 'g') AS BIGINT), 0) AS votes,
    sq_candidato IS NOT NULL AND nr_turno IS NOT NULL AND cd_municipio IS NOT NULL AND nr_zona IS NOT NULL AS has_key
FROM vote_records
