WITH staged AS (
    SELECT kind, label, count(*) AS staged_rows, min(table_year) AS first_year, max(table_year) AS last_year
    FROM (
        SELECT table_year, unnest(['party', 'candidate']) AS kind, unnest([partido, nome]) AS label
        FROM {{typed_tables}}
    )
    WHERE table_year IS NOT NULL GROUP BY ALL
), stored AS (
    SELECT 'party' AS kind, party_label AS label, count(*) AS stored_rows FROM party_labels GROUP BY label
    UNION ALL SELECT 'candidate', candidate_label, count(*) FROM candidate_labels GROUP BY candidate_label
)
SELECT
    kind, label, coalesce(stored_rows, 0) AS stored_rows, coalesce(staged_rows, 0) AS staged_rows,
    first_year, last_year,
    CASE WHEN stored.stored_rows IS NULL THEN 'missing' WHEN stored.stored_rows > 1 THEN 'repeated'
        WHEN staged.staged_rows IS NULL THEN 'unused' ELSE 'ok' END AS status
FROM staged FULL JOIN stored USING (kind, label)
WHERE label IS NOT NULL
