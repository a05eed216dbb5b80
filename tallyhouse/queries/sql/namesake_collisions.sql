WITH records AS (
    SELECT DISTINCT
        regexp_replace(nm_candidato, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS candidate_label, nr_titulo, dt_nascimento,
        ano_eleicao
    FROM candidate_records
    WHERE candidate_label <> '' AND nr_titulo IS NOT NULL AND dt_nascimento IS NOT NULL
)
SELECT
    candidate_label, count(DISTINCT a.nr_titulo) AS voter_numbers, count(DISTINCT a.dt_nascimento) AS birth_dates,
    count(DISTINCT a.ano_eleicao) AS num_years,
    num_years > 1 AND NOT bool_or(
        a.ano_eleicao <> b.ano_eleicao AND (a.nr_titulo = b.nr_titulo OR a.dt_nascimento = b.dt_nascimento)
    ) AS false_reelection
FROM records AS a JOIN records AS b USING (candidate_label)
GROUP BY candidate_label
HAVING bool_or(a.nr_titulo <> b.nr_titulo AND a.dt_nascimento <> b.dt_nascimento)
