WITH texts AS (
    SELECT
        *,
        regexp_replace(coalesce(qt_votos, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS written,
        regexp_replace(qt_votos, '[^0-9]', '', 'g') AS digits
    FROM {{clean_votes}}
)
SELECT
    ano_eleicao,
    CASE
        WHEN written = '' THEN 'missing'
        WHEN digits = '' THEN 'no_digits'
        WHEN TRY_CAST(digits AS BIGINT) IS NULL THEN 'overflow'
        WHEN written = digits THEN 'plain'
        WHEN regexp_full_match(written, '[0-9]{1,3}([. ][0-9]{3})+') THEN 'grouped'
        ELSE 'distorted'
    END AS form,
    count(*) AS records, sum(votes)::BIGINT AS votes, count(DISTINCT file_name) AS files
FROM texts
GROUP BY 1, 2
