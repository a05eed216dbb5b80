WITH years AS (
    SELECT candidate_label, year, sum(votes) AS votes FROM {{named_rows}} GROUP BY ALL
), numbered AS (
    SELECT *, year - lag(year) OVER (PARTITION BY candidate_label ORDER BY year) AS gap FROM years
), streaks AS (
    SELECT *, max(CASE WHEN gap IS DISTINCT FROM 4 THEN year END)
        OVER (PARTITION BY candidate_label ORDER BY year) AS first_year
    FROM numbered
)
SELECT
    candidate_label, first_year, max(year) AS last_year, count(*)::INTEGER AS elections, sum(votes)::BIGINT AS votes,
    first_year - lag(max(year)) OVER (PARTITION BY candidate_label ORDER BY first_year) AS years_away
FROM streaks
GROUP BY candidate_label, first_year
