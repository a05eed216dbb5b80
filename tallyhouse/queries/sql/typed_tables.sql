-- Every warehouse row with its table's year, its trimmed name, and its year and votes where they are integers.
SELECT
    *,
    CASE WHEN regexp_full_match(table_name, 'staging_raw_[0-9]{4}')
        THEN right(table_name, 4)::INTEGER END AS table_year,
    regexp_replace(nome, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS candidate_label,
    CASE WHEN regexp_full_match(ano, ' *[+-]?[0-9]+ *') THEN TRY_CAST(ano AS INTEGER) END AS stated_year,
    CASE WHEN regexp_full_match(votos, ' *[+-]?[0-9]+ *') THEN TRY_CAST(votos AS BIGINT) END AS stated_votes
FROM staging_rows
