SELECT
    search_id, page_no, position, arrival_no, package ->> 'name' AS name, package ->> 'title' AS title,
    package ->> 'metadata_modified' AS metadata_modified,
    coalesce(json_array_length(package, '$.resources'), 0)::INTEGER AS resource_count
FROM {{search_listings}}
WHERE ok AND reached
