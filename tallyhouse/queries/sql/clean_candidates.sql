-- Candidate records with their office, party and name cleaned.
SELECT
    *,
    upper(regexp_replace(ds_cargo, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS office,
    upper(regexp_replace(sg_partido, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS party,
    regexp_replace(nm_candidato, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name,
    coalesce(starts_with(ds_sit_tot_turno, 'ELEITO'), false) AS won
FROM candidate_records
