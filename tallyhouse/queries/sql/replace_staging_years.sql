WITH stored AS (
    SELECT table_year AS ano, count(*) AS row_count, coalesce(sum(stated_votes), 0) AS votes
    FROM {{typed_tables}}
    WHERE table_year IS NOT NULL
    GROUP BY table_year
), loaded AS (
    SELECT ano, count(*) AS row_count, sum(votos) AS votes FROM {{normalize_vote_records}} GROUP BY ano
)
SELECT
    ano,
    CASE WHEN loaded.ano IS NULL THEN 'kept' WHEN stored.ano IS NULL THEN 'created' ELSE 'replaced' END AS action,
    coalesce(stored.row_count, 0) AS rows_before,
    coalesce(loaded.row_count, stored.row_count) AS rows_after,
    coalesce(loaded.votes, stored.votes)::BIGINT AS votes_after
FROM stored FULL JOIN loaded USING (ano)
