-- The resources that the search pages list.
SELECT
    search_id, search_year, page_no, position, fetched_at, ok, clean_name,
    generate_subscripts(json_extract(package, '$.resources[*]'), 1) AS resource_position,
    unnest(json_extract(package, '$.resources[*]')) AS resource
FROM {{search_listings}}
