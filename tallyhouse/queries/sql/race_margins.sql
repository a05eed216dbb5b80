WITH races AS (
    SELECT
        year, cargo, unit, turno, count(*) AS candidates, sum(votes)::BIGINT AS race_votes,
        list(candidate_label ORDER BY votes DESC, candidate_label) AS names,
        list(votes ORDER BY votes DESC) AS counts
    FROM {{race_entries}}
    GROUP BY ALL
)
SELECT
    * EXCLUDE (names, counts), names[1] AS leader, names[2] AS runner_up, counts[1] - counts[2] AS margin_votes,
    CASE WHEN race_votes > 0 THEN margin_votes / race_votes END AS margin_share
FROM races
