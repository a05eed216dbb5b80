WITH offers AS (
    SELECT *, resource ->> 'url' AS url, string_split(url, '/')[-1] AS file_name
    FROM {{search_resources}}
    WHERE search_year BETWEEN 2014 AND 2022
)
SELECT DISTINCT ON (file_name) file_name, url, search_year
FROM offers
WHERE right(url, 4) IN ('.zip', '.csv')
ORDER BY search_year, search_id, page_no, position, resource_position
