-- The rows of the staging tables proper that have a name.
SELECT
    candidate_label, table_year, cargo, uf, turno, partido,
    coalesce(stated_year, table_year) AS year,
    coalesce(stated_votes, 0) AS votes,
    CASE WHEN cargo = 'PRESIDENTE' THEN 'BR' ELSE uf END AS unit,
    coalesce(starts_with(tipo_resultado, 'ELEITO'), false) AS won
FROM {{typed_tables}}
WHERE table_year IS NOT NULL AND candidate_label <> ''
