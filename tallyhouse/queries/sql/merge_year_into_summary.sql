WITH sides AS (
    SELECT candidate_label, table_year = (SELECT max(table_year) FROM {{typed_tables}}) AS is_new FROM {{named_rows}}
), changes AS (
    SELECT
        candidate_label,
        CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS change
    FROM sides
    GROUP BY candidate_label
)
SELECT * FROM {{reelection_summary}} JOIN changes USING (candidate_label)
