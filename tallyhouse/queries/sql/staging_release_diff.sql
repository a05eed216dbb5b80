WITH staged AS (
    SELECT table_year AS year, candidate_label, sum(votes)::BIGINT AS old_votes FROM {{named_rows}} GROUP BY 1, 2
), released AS (
    SELECT ano AS year, regexp_replace(nome, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS candidate_label,
        sum(votos)::BIGINT AS new_votes
    FROM {{normalize_vote_records}}
    WHERE candidate_label <> ''
    GROUP BY 1, 2
)
SELECT
    year, candidate_label, old_votes, new_votes,
    CASE WHEN old_votes IS NULL THEN 'added' WHEN new_votes IS NULL THEN 'removed' ELSE 'recounted' END AS change
FROM staged FULL JOIN released USING (year, candidate_label)
WHERE old_votes IS DISTINCT FROM new_votes AND year IN (SELECT year FROM staged INTERSECT SELECT year FROM released)
