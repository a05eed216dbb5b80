WITH names AS (
    SELECT file_path, string_split(file_path, '/')[-1] AS name FROM data_files
), roles AS (
    SELECT file_path, 'votacao' AS kind,
        unnest(regexp_extract_all(name, 'votacao_candidato_munzona_([0-9]{4})_', 1)) AS digits
    FROM names
    UNION
    SELECT file_path, 'candidatos', unnest(regexp_extract_all(name, 'consulta_cand_([0-9]{4})_', 1)) FROM names
    UNION
    SELECT file_path, 'candidatos', unnest(regexp_extract_all(name, 'candidatos-([0-9]{4})\.csv', 1)) FROM names
)
SELECT
    file_path, coalesce(kind, 'other') AS kind, digits::INTEGER AS ano, octet_length(content) AS size_bytes,
    coalesce(digits::INTEGER IN (2002, 2006, 2010, 2014, 2018, 2022, 2026), false) AS imported
FROM data_files LEFT JOIN roles USING (file_path)
