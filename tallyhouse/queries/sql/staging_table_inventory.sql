SELECT
    table_name, table_year, count(*) AS row_count,
    count(*) FILTER (coalesce(candidate_label, '') = '') AS nameless_rows,
    count(*) FILTER (stated_votes IS NULL) AS bad_vote_rows,
    count(*) FILTER (stated_year IS NULL) AS bad_year_rows,
    count(*) FILTER (stated_year <> table_year) AS other_year_rows
FROM {{typed_tables}}
GROUP BY ALL
