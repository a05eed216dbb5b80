-- With a single dummy, the fit is the pooled slope within both groups and the gap between their intercepts.
WITH entries AS {{race_entries}}, observed AS (
    SELECT
        cargo, votes / sum(votes) OVER race AS share, 1 / count(*) OVER race AS field,
        (cargo, unit, candidate_label, year - 4)
            IN (SELECT (cargo, unit, candidate_label, year) FROM entries WHERE won) AS incumbent
    FROM entries
    WHERE turno = 1
    WINDOW race AS (PARTITION BY year, cargo, unit)
    QUALIFY sum(votes) OVER race > 0
), sides AS (
    SELECT
        cargo, incumbent, count(*) AS size, count(DISTINCT field) AS fields, avg(share) AS mean_share,
        avg(field) AS mean_field, regr_sxy(share, field) AS sxy, regr_sxx(share, field) AS sxx
    FROM observed
    GROUP BY ALL
), slopes AS (
    SELECT cargo, CASE WHEN count(*) = 2 AND max(fields) > 1 THEN sum(sxy) / sum(sxx) END AS field_effect
    FROM sides
    GROUP BY cargo
)
SELECT
    cargo, sum(size)::BIGINT AS observations,
    sum(mean_share - field_effect * mean_field) FILTER (NOT incumbent) AS intercept,
    sum(mean_share - field_effect * mean_field) FILTER (incumbent) - intercept AS incumbent_effect,
    field_effect
FROM sides JOIN slopes USING (cargo)
GROUP BY cargo, field_effect
