-- The packages on the search pages, with trimmed name and title and the year of result datasets.
SELECT
    * EXCLUDE (response, packages),
    (so_far - len(packages) + position)::INTEGER AS arrival_no,
    regexp_replace(coalesce(package ->> 'name', ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS clean_name,
    regexp_replace(coalesce(package ->> 'title', ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS clean_title,
    coalesce(
        nullif(regexp_extract(clean_title,
            '(?i)^resultados[\pZ\t-\r\x85]*-[\pZ\t-\r\x85]*(20[0-9]{2})([^\pL\pN_]|$)', 1), ''),
        nullif(regexp_extract(clean_name, '(?i)^resultados[-_ ]*(20[0-9]{2})([^\pL\pN_]|$)', 1), '')
    )::INTEGER AS year
FROM (
    SELECT *, generate_subscripts(packages, 1)::INTEGER AS position, unnest(packages) AS package FROM {{search_pages}}
)
