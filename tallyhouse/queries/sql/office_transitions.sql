WITH years AS (
    SELECT nr_titulo, ano_eleicao, min(office) AS office, bool_or(won) AS won
    FROM {{clean_candidates}}
    WHERE nr_titulo IS NOT NULL AND office <> ''
    GROUP BY ALL
), steps AS (
    SELECT
        office AS from_office, won AS from_won, lead(office) OVER career AS to_office, lead(won) OVER career AS to_won
    FROM years
    WINDOW career AS (PARTITION BY nr_titulo ORDER BY ano_eleicao)
)
SELECT
    from_office, from_won, to_office, count(*) AS moves, count(*) FILTER (to_won) AS wins,
    count(*) / sum(count(*)) OVER (PARTITION BY from_office, from_won) AS move_share
FROM steps
WHERE to_office IS NOT NULL
GROUP BY from_office, from_won, to_office
